"""Structured Streaming stages; each runs ``availableNow`` on its own checkpoint,
so a rerun processes only new input and an interrupted run resumes."""
