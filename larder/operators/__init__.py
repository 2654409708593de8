"""Operators: DataFrame in, DataFrame out, planned by Catalyst."""
