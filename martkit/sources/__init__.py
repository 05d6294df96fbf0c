"""Readers and writers: input tables, delimited staging, Parquet lakes and snapshots, SAS, JDBC."""
