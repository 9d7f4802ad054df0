"""The jobs: each builds one result DataFrame from input DataFrames."""
