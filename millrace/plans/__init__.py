"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A plan binds operators or a job to the declared tables. A streaming plan replays its table through the
job as a backlog, with sinks in the cluster's shared directory, and returns the job's output. Most plans
have an independent reference implementation in an adjacent SQL file; the tests compare the two.
"""
