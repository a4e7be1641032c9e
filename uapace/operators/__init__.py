"""DataFrame operators of the editions: pure functions from DataFrames to a DataFrame."""
