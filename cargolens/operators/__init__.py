"""General table operators over DataFrames (joins, windows, aggregates, reshaping)."""
