"""DataFrame -> DataFrame operators: validation, ingest, search, diversification, indexing."""
