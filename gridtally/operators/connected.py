"""Connected components: group members that are linked, directly or transitively, by shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.skew import salted_join
from gridtally.scratch import drop_materialized, materialize


def find_linked_groups(memberships: DataFrame, member: str, shared: str) -> DataFrame:
    """Map ``member`` to ``group_name``, the smallest member connected to it through ``shared`` values.

    Each group's smallest member and any isolated members are omitted. Each member is linked only to the
    smallest member with the same value, so a value shared by n members produces n edges rather than n^2.
    """
    min_members = memberships.groupBy(shared).agg(F.min(member).alias("low"))
    edges = salted_join(memberships.select(member, shared), min_members, shared).select(
        F.col(member).alias("high"), "low"
    )
    components = connected_components(edges)
    return components.select(
        F.col("high").alias(member), F.col("low").alias("group_name")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewire edges ``high >= low`` until every node points directly to the smallest node in its component.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The number of passes is logarithmic in the path length, and the edge count
    never grows. Neighbours are processed with ``min`` aggregates and salted joins, never collected into lists.
    """
    edges = materialize(_drop_self_loops_and_duplicates(edges))
    while not _is_star_forest(edges):
        prev_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        drop_materialized(prev_edges, large_star_edges)
    return edges


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("high") != F.col("low")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    parents = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, parents, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join(edges, _find_min_neighbours(edges), "high")
    return _drop_self_loops_and_duplicates(
        joined.select(new_high.alias("high"), F.col("least").alias("low"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "high").alias("points")
    )
    return nodes.where(F.col("points") & (F.col("edges") > 1)).isEmpty()
