"""Readers and parsers: raw text lines in, typed DataFrames out."""
