"""Correlate sentiment about an asset with its price, on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame transformations,
``sources`` provides access to tables and remote services, and ``plans`` and ``streaming`` define the jobs.
"""

__version__ = "0.1.0"
