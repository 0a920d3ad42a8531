"""cartlens: retail ETL and analytics on Spark DataFrames.

The package loads a shop's product, customer and cart-line feeds, conforms them
to a typed warehouse model and answers sales, customer and product-lifecycle
questions on top of it. Every transform is a lazy function from DataFrames to a
DataFrame; only the job functions in :mod:`cartlens.jobs` read or write storage.
"""

__version__ = "0.1.0"
