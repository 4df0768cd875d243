"""telcomart: weekly subscriber qualification on Spark.

The library masters subscriber records from several partner feeds, cleans
rated usage events, totals them per calendar week and publishes the
subscribers whose weekly revenue reaches a threshold as a star schema
(subscriber dimension + weekly fact) with a marketing report.

Everything is expressed as DataFrame transformations so that Catalyst can
push filters and projections into the scans and Spark can partition the
work across a cluster.
"""

__version__ = "0.1.0"
