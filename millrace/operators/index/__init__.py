"""Search indexes: actions and documents, bulk requests, failed writes and reconciliation."""
