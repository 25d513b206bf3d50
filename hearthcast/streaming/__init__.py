"""Structured Streaming services: the scorer and its monitors."""
