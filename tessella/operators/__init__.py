"""DataFrame operators. Each takes and returns DataFrames (or a report DataFrame)."""
