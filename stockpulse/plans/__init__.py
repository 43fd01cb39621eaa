"""Logical plans of the jobs, each a function of input DataFrames."""
