"""Batch and streaming readers for the shop's feeds, and sinks for results."""
