"""Readers and writers: CSV files and line tables, JDBC, the target table."""
