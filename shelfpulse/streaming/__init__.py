"""Structured Streaming jobs. Each resumes from a checkpoint stored next to its output."""
