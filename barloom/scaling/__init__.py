"""Utilities for distributing work evenly across tasks when keys are skewed."""
