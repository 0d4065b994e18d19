"""Readers and writers: Parquet tables, delimited text, GeoJSON,
report sinks and tables built up from batches."""
