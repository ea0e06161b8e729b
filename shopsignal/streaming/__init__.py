"""Shared components for Structured Streaming jobs."""
