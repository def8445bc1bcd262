"""Plans that build, export, check and repair the search index."""
