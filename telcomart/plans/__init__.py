"""Jobs that publish tables: staging, mastering, the star schema, the report
export, incremental merges and the full refresh."""
