"""Batch operators: functions from DataFrames to DataFrames or to small models."""
