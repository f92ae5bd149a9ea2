"""Output sinks: Parquet tables, keyed tables with upsert support, and the metric store."""
