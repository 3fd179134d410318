"""Batch jobs that read their inputs, transform them and write to a store."""
