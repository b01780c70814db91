"""Structured Streaming jobs over arriving extract deliveries."""
