"""Batch jobs that read files or maintain stored tables and are safe to rerun after a failure."""
