"""Structured Streaming jobs over incoming Parquet files.

Files are read from the `landing` folder, which defaults to the raw table's location in `source`.
Each run processes all available files and stops. Progress is checkpointed in the warehouse, so the next
run with the same warehouse resumes from there and every row is counted exactly once.
"""
