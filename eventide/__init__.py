"""eventide: continuous relational queries over event streams and change logs on Spark.

Jobs are plain ``DataFrame -> DataFrame`` functions built from Spark SQL expressions,
so Catalyst plans them and the same code serves batch runs over landed data and
Structured Streaming runs over live feeds.
"""

__all__ = ["session"]
