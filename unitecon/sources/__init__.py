"""Readers and writers: declared schemas, table loading, snapshots, JDBC."""
