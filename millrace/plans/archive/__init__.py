"""Plans over columnar archives of typed rows."""
