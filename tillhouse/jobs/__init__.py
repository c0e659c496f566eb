"""Idempotent batch jobs that read tables, apply a plan and write the results."""
