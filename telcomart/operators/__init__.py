"""DataFrame -> DataFrame building blocks of the subscriber and usage jobs."""
