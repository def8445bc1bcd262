"""Remove exact duplicates, near-duplicates and repeated passages."""
