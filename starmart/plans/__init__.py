"""Batch jobs that load, build, maintain and publish stored tables."""
