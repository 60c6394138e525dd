"""textdex: full-text search over document tables as PySpark jobs.

Documents are tokenized by one shared rule, indexed into positional
postings and additive statistics stored as Parquet, and searched with BM25
ranking one request at a time or whole request tables at once. See
``textdex.jobs`` for ready-made jobs and ``textdex.plans`` for the building
blocks.
"""
