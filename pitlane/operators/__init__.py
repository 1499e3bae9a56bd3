"""General table operators: dedup, quality checks, ranking, sets, upserts."""
