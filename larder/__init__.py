"""larder: restaurant order analytics and table maintenance on Spark.

The package turns raw order messages, replicated source tables and change
feeds into validated fact tables, customer and restaurant marts and
dashboard answers, and offers DataFrame operators for merges, schema
enforcement and evolution, versioned reads, clones, retention, compaction
and clustering over plain Parquet.

Everything is expressed with Spark's DataFrame, SQL and Structured
Streaming APIs so Catalyst plans the work and executors run it.
"""

__version__ = "0.1.0"
