"""Desk operators: pure functions from DataFrames (and plain parameters) to a DataFrame."""
