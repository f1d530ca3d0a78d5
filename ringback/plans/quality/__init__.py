"""Reports on source data quality and the effects of the cleaning rules."""
