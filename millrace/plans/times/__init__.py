"""Plans that format, parse and validate a table's date and time columns."""
