"""Postal directory jobs, organized into one package per domain.

In each package, ``jobs`` defines the entry points, which take a SparkSession and a data directory.
The other modules contain DataFrame transformations that are independent of the data source. Each
``.sql`` file is the reference query for the job of the same name; see :mod:`postalmanac.statements`.
"""
