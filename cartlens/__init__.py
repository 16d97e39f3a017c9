"""cartlens: cart-abandonment analytics on Spark.

Finds cart events that no successful checkout follows, works out what each
abandoned cart still holds, assigns promotion buckets, publishes
date-partitioned tables and reports on them. Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own expressions.
"""

__version__ = "0.1.0"
