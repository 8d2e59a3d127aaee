"""tidepool: trending-word feeds and order-exchange jobs as Spark DataFrame transformations.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
functions, so the same code serves batch tables and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
