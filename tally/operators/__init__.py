"""Operators: DataFrame-in, DataFrame-out building blocks (counting, ranking, joins, carry)."""
