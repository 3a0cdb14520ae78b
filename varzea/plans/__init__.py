"""Table builders: each takes DataFrames and returns a lazy DataFrame."""
