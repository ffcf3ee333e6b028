"""Input sources (Parquet, Kafka, JDBC), their declared schemas, and job output tables."""
