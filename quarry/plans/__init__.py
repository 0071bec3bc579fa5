"""End-to-end jobs, each taking (spark, data_dir) and returning a DataFrame, grouped by the table they read."""
