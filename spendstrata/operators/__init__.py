"""Operators that transform DataFrames or fit bounded-size models on them."""
