"""Relational operators over DataFrames: versions, rankings, joins, words."""
