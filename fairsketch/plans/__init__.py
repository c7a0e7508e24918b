"""Execution helpers for size-aware joins, materializing results and shared cluster storage."""
