"""Reports on the fact and dimension tables. Each takes DataFrames and returns a DataFrame."""
