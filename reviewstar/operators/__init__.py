"""DataFrame operators: each takes and returns DataFrames and leaves reading and writing to plans."""
