"""Structured Streaming jobs: checkpointed, restartable, with idempotent or exactly-once sinks."""
