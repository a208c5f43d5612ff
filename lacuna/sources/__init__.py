"""Readers and writers for Parquet, TSV, Avro, JDBC and catalog tables."""
