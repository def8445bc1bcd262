"""Convert message threads into training conversations."""
