"""Readers, parsers and writers that convert between stored data and typed DataFrames."""
