"""Structured Streaming job execution and streaming-only monitors."""
