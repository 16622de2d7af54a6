"""Idempotent batch jobs that read from input paths and write their results to storage."""
