"""Structured Streaming jobs that keep the lake current as data arrives."""
