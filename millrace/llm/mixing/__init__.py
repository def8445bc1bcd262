"""Resample a corpus to match target domain and source weights."""
