"""Batch jobs that move data through the lake. Each job is safe to rerun after a failure."""
