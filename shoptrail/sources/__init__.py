"""Readers and writers: Parquet and CSV inputs, stored tables and database export."""
