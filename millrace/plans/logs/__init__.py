"""Plans for raw topics: archiving, start offsets, replays and consumer lag."""
