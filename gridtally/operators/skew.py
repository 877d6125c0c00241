"""Join rows to per-group aggregates when the join key may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


def salted_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting each key to spread it across tasks. Supports inner, left and semi joins.

    Spark's adaptive skew join applies only if both sides come directly from a shuffle, which is not the case
    when ``lookup`` was just aggregated by the join key. The salt is a hash of each row's content. Lookup rows
    are replicated only for the salts that occur with their key, so rare keys cost nothing extra.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, join_keys)
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")
