"""DataFrame operators: lazy functions from DataFrames to DataFrames, taking key and column names."""
