"""Brute-force DuckDB reference queries for testing the corpus operators."""

from importlib.resources import files


def load_statement(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
