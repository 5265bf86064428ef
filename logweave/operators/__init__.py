"""Relational building blocks composed by the jobs."""
