"""Idempotent batch jobs that orchestrate operators and write tables."""
