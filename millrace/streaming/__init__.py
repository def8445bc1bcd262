"""Running micro-batches, and the targets that they can be written to more than once without harm."""
