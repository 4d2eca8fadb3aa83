"""Batch jobs that build and maintain stored tables. All jobs are safe to rerun."""
