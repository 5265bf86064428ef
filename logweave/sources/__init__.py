"""Readers and writers: files, catalog tables, JDBC databases and cell tables."""
