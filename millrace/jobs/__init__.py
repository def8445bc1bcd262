"""Long-running streaming jobs. Each is a frozen dataclass of settings with ``start`` and ``catch_up`` methods."""
