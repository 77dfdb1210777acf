"""Reusable DataFrame operators: key checks, modes, de-duplication, ranking."""
