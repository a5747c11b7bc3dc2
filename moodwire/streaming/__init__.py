"""Structured Streaming jobs that resume from checkpoints and count each record exactly once."""
