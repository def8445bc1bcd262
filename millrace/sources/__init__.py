"""Data sources: Parquet tables, topics with start positions, backlogs and ORC archives."""
