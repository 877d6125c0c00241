"""Named queries. Each runs one job on the input tables in a data directory and returns the result.

All take ``(spark, data_dir)``. Jobs that write tables use a new directory under ``spark.checkpoint.dir``.
Queries expressible in plain SQL have a reference version in ``sql/<name>.sql``, and the tests compare the two.
"""
