"""Data sources and sinks: schemas, landed feeds, the table store and a JDBC warehouse."""
