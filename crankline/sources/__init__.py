"""Data sources and sinks: files, Kafka, tables, the catalog and a JDBC database."""
