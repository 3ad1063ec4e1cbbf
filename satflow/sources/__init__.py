"""Scans of the stored tables and record sinks (Parquet, Avro, keyed records, Kafka)."""
