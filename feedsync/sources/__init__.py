"""Readers and writers: stored tables, landed YAML files, exported text, JDBC."""
