"""Readers and writers: warehouse tables, CSV exports and Parquet stores."""
