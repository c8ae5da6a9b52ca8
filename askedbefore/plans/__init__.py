"""Batch jobs: each reads its inputs, applies operators and models, and writes its outputs."""
