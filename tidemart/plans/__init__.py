"""Batch jobs that read stored tables, apply operators, publish the results and audit each step."""
