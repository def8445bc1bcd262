"""Raw topics: offsets, lag, replay plans and window batches."""
