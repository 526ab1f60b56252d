"""Readers and writers: Parquet tables, raw and clean-zone CSV, partitioned tables, snapshots."""
