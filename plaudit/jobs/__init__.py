"""Batch jobs. Each takes its input data and output directories, and runs to completion."""
