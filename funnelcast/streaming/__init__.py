"""Streaming versions of the funnel facts, exactly-once through checkpoints."""
