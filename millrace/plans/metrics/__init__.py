"""Plans for the metric log: ETL jobs, statistics and models."""
