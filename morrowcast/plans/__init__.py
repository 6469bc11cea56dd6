"""Batch jobs that compose operators and write their results to a workspace."""
