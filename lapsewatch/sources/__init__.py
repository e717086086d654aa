"""Readers and writers for CSV deliveries, Parquet tables and state persisted between batches."""
