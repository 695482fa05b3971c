"""Structured Streaming jobs that update the tables in `dockledger.incremental`."""
