"""Reports on source data quality issues that would distort the metrics."""
