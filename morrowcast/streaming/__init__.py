"""Structured Streaming jobs. Each returns an unstarted writer, so the caller chooses the trigger."""
