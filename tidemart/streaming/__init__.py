"""Structured Streaming jobs.

Each `start_*` function takes streaming inputs, stores its checkpoint in the warehouse and returns
the running query. `every` sets the trigger interval. Without it, the query processes all available
data and stops; calling the function again resumes from the checkpoint.
"""
