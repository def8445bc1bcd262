"""Change-data-capture replication and streaming ETL on Apache Spark.

The package is layered, and each layer depends only on those listed before it:

``functions``  column expressions: lossless JSON, datetime patterns, cell encoding
``operators``  DataFrame transforms: decoding, upserts, change history, audits
``sources``    tables, topics, start positions and backlogs
``streaming``  restart-safe sinks and micro-batch execution
``jobs``       configurable long-running jobs
``plans``      predefined queries over a directory of tables
``cli``        the command-line interface
"""

__version__ = "0.1.0"
