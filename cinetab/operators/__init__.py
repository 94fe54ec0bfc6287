"""Reusable DataFrame operators: relational steps, line validation and
graph traversal."""
