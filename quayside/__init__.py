"""Daily data ingestion on Spark: extract, validate, unpack, decrypt, publish and audit."""
