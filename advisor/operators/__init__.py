"""DataFrame operators: each takes and returns DataFrames, with names and constants as parameters."""
