"""Feed jobs and cross-feed analyses, each a function of DataFrames plus a run_* entry of (spark, location)."""
