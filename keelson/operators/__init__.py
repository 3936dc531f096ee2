"""DataFrame-to-DataFrame steps of the ingestion jobs."""
