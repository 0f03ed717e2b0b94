"""Transformations from DataFrames to DataFrames or models. Operators do not publish output."""
