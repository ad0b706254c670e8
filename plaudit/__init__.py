"""Batch and streaming sentiment analytics for comments on trending videos."""

__version__ = "0.1.0"
