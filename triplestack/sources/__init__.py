"""Readers that turn landed files (or tables of their lines) into DataFrames."""
