"""Whole jobs: coverage layers, staging and incremental upkeep."""
