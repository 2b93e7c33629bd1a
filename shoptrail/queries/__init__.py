"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables defined in :mod:`shoptrail.sources.tables`. Queries write
any intermediate tables to a new directory under ``spark.checkpoint.dir``. Queries expressible in
plain SQL have a reference implementation in ``sql/<name>.sql``, which the tests compare against.
"""
