"""Transformations used to compose jobs. Each takes DataFrames and returns one, without referencing tables or paths."""
