"""Command-line interface. Run ``python -m millrace COMMAND``, or pass ``__main__.py`` to ``spark-submit``."""

from millrace.cli.commands import build_parser, main
from millrace.cli.jobs import JOBS, build_job

__all__ = ["JOBS", "build_job", "build_parser", "main"]
