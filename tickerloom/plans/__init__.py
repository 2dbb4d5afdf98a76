"""Batch jobs. Each takes a ``Context``, composes operators into a single plan, and commits its output atomically."""
