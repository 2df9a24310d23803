"""Terrain-corrected weather forecasts on a hexagonal grid, built on PySpark.

``functions`` contains SQL expression builders, ``operators`` contains DataFrame transformations,
``sources`` handles I/O, ``plans`` and ``streaming`` compose them into jobs, and ``queries`` runs each
job or operator against a directory of input tables.
"""
