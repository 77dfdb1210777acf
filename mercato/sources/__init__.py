"""Readers and writers: headered CSV (plain or gzip), folders of CSV files,
JDBC tables and JSON records."""
