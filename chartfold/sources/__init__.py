"""Readers for source tables: columnar files, CSV extracts and relational databases."""
