"""Analysis plans: pure functions from crash DataFrames to result DataFrames."""
