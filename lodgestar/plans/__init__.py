"""The warehouse's jobs and reports, each a function of DataFrames."""
