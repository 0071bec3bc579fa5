"""quarry: statistics and classical machine learning on tables and streams, as Spark jobs."""
