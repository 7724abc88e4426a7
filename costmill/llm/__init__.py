"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and sharding.

Operators take DataFrames with ``doc_id`` (long) and ``text`` columns. They select the required columns
before adding new ones to avoid name collisions. They may read their input more than once, so it
should be a materialized table. Intermediate results are written to Parquet under
``spark.checkpoint.dir``, so they survive executor loss.

The rest of the library does not depend on this package.
"""
