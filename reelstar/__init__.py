"""A movie-ratings warehouse on Apache Spark: ingestion, star schema, reports and models."""
