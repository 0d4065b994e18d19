"""Territorial statistics on Spark.

Loads code lists, income feeds, boundary GeoJSON and education extracts as
DataFrames, cleans codes and labels, slices indicators by place and year,
computes shares, joins values to polygon outlines and writes chart-ready
tables. Every job is a DataFrame plan; Catalyst and AQE choose the physical
strategy.
"""

__version__ = "0.1.0"
