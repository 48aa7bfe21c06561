"""End-to-end jobs and the (spark, data_dir) query entry points."""
