"""Predefined queries that run the operators with production settings on a directory of tables."""
