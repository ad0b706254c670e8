"""Idempotent sinks that are safe to use when a batch, a load or a whole job is rerun."""
