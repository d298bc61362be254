"""Batch jobs: each reads its sources, transforms the data and writes the result."""
