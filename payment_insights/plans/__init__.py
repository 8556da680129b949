"""Batch analyses, one package per business area.

In each package, `jobs` holds the entry points, which take a SparkSession and a data directory. The
other modules contain DataFrame transformations that are independent of the data source.
"""
