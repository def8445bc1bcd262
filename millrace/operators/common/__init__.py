"""Domain-independent operators: upserts, reject handling, JSON rows, and skew-tolerant joins and windows."""
