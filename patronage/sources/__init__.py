"""Data sources and sinks: schemas, readers, table storage and scratch directories."""
