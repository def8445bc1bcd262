"""Plans that scan, compact and load the wide-column store."""
