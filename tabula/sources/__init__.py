"""Readers for the input tables and parsers for the raw text files."""
