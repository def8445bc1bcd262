"""Metric events: decoding, event time, statistics and models."""
