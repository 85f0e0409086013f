"""End-to-end jobs over the indicator tables, each a function of (spark, data_dir)."""
