"""Structured Streaming jobs over the telematics feed."""
