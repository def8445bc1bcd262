"""Plans for stream windowing: batches, watermarks and late events."""
