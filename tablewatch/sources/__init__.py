"""Readers and writers: declared-schema file scans, JDBC fetch and partitioned sinks."""
