"""Batch jobs that build, reset and incrementally update a bronze, silver and gold warehouse."""
