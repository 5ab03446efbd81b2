"""Composed jobs: batch stages, full refresh, incremental runs and reports."""
