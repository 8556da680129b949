"""Structured Streaming jobs. Each resumes from its checkpoint given the same output directory."""
