"""Structured Streaming jobs and sinks: checkpointed, restartable, idempotent."""
