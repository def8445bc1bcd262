"""Wide-column tables: scanning, compacting and loading cells."""
