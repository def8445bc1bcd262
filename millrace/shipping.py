"""Support for running the library's Python helpers on executors that don't have it installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module or package by value instead of by reference, so its code ships with each task that uses it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
