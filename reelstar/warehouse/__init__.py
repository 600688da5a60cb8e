"""Storage backends for the star schema: versioned Parquet, catalog tables or a SQL database."""
