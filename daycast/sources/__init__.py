"""Readers for the input tables, and parsers that turn fetched documents into typed rows.

Each fetched document is a single row, so the parsers use array functions within that row and avoid shuffles.
Missing values are always returned as null, never as NaN.
"""
