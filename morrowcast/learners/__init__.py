"""Numerical routines that Spark tasks apply to a single bounded-size block of rows."""
