"""Readers and writers: landed JSON lines, named tables, JSON and Parquet datasets."""
