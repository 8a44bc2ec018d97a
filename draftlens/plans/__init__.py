"""Batch jobs that connect operators to persisted state and published outputs. Every job is safe to rerun."""
