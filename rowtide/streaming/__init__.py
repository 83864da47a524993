"""Checkpointed streaming queries, event time and write policies."""
