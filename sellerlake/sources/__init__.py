"""Readers that parse raw exports into rows of string cells, without type inference."""
