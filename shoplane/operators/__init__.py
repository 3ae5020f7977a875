"""DataFrame operators over the shop tables; each takes and returns DataFrames."""
