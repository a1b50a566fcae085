"""Readers: lake tables, day-pruned scans, topic records and Avro files."""
