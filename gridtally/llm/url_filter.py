"""URL filtering against large allowlists and blocklists, without shuffling the corpus.

Each URL is expanded into the list entries that could match it: its host suffixes combined with its path prefixes.
These candidates form the corpus's key universe. A Bloom filter cascade over that universe gives exact membership
tests at a few bytes per entry, so pages are classified map-side.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridtally.llm.bloom import MAX_FILTER_BYTES, BloomFilterCascade, build_cascade
from gridtally.scratch import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
CANDIDATES_SCHEMA = "array<struct<is_rule boolean, length int, labels int, verdict string, entry string, key string>>"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_sites: DataFrame,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``blocked_site`` and ``verdict`` columns for each ``url`` in ``pages``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match takes precedence; ties go to the deeper
    host, then to block. If no rule matches, a URL is blocked when its host equals or is a subdomain of a ``host``
    in ``blocked_sites``, and allowed otherwise.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. A URL that is
    null or has no ``://`` gets an empty host and path and is allowed. List entries without a host or with an
    unknown verdict are ignored, and a null path matches every path. Each input row produces one output row, and
    existing columns with the output names are overwritten. If the cascade would exceed ``max_filter_bytes``,
    matching falls back to a join with the same result.
    """
    entries = _build_rule_entries(rules, blocked_sites)
    # Safe to collect: at most one row per kind, host depth and path length, regardless of list size.
    shapes = entries.select("kind", "labels", "path_length").distinct().collect()
    url = F.coalesce("url", F.lit(""))
    pages = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    )
    candidates = _candidate_entries(shapes)
    cascade = build_cascade(
        entries,
        pages.select(F.explode(candidates["key"]).alias("key")),
        max_filter_bytes,
    )
    pages_with_rule = (
        _match_rules_by_cascade(pages, candidates, cascade)
        if cascade
        else _match_rules_by_join(pages, candidates, entries)
    )
    best_match = F.col("rule")
    return pages_with_rule.withColumns(
        {
            "rule": F.when(best_match["is_rule"], best_match["entry"]),
            "blocked_site": F.when(~best_match["is_rule"], best_match["entry"]),
            "verdict": F.coalesce(best_match["verdict"], F.lit("allow")),
        }
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _lookup_key(kind: Column, host: Column, path: Column) -> Column:
    return F.concat_ws("#", kind, host, path)


def _build_rule_entries(rules: DataFrame, blocked_sites: DataFrame) -> DataFrame:
    kind = F.col("kind")
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return (
        rules.select(F.col("verdict").alias("kind"), "host", "path")
        .where(kind.isin("allow", "block"))
        .union(blocked_sites.select(F.lit("site"), "host", F.lit("")))
        .where(host != "")
        .select(
            kind,
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
            _lookup_key(kind, host, path).alias("key"),
        )
    )


def _candidate_entries(shapes: list[Row]) -> Column:
    """Build a URL's candidate entries, one per applicable shape (kind, host depth and path length).

    The struct fields are ordered by precedence, so the maximum listed candidate is the best match.
    """
    host, path = F.col("host"), F.col("path")

    def is_applicable(shape: Column) -> Column:
        dot_count = F.length(host) - F.length(F.replace(host, F.lit(".")))
        return (shape["labels"] <= dot_count + 1) & (
            shape["path_length"] <= F.length(path)
        )

    def build_candidate(shape: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
        prefix = F.left(path, shape["path_length"])
        verdict = F.when(shape["kind"] == "allow", "allow").otherwise("block")
        entry = F.concat(suffix, prefix)
        key = _lookup_key(shape["kind"], suffix, prefix)
        return F.struct(
            shape["kind"] != "site",
            F.length(entry),
            shape["labels"],
            verdict,
            entry,
            key,
        )

    if not shapes:
        return F.array().cast(CANDIDATES_SCHEMA)
    shape_literals = [
        F.struct(*(F.lit(value).alias(name) for name, value in shape.asDict().items()))
        for shape in shapes
    ]
    return F.transform(
        F.filter(F.array(*shape_literals), is_applicable), build_candidate
    ).cast(CANDIDATES_SCHEMA)


def _match_rules_by_cascade(
    pages: DataFrame, candidates: Column, cascade: BloomFilterCascade
) -> DataFrame:
    probed = pages.withColumn("rule", cascade.lists(candidates["key"]))
    return probed.withColumn(
        "rule",
        F.array_max(
            F.zip_with(candidates, "rule", lambda entry, hit: F.when(hit, entry))
        ),
    )


def _match_rules_by_join(
    pages: DataFrame, candidates: Column, entries: DataFrame
) -> DataFrame:
    url_candidates = (
        pages.select("host", "path")
        .distinct()
        .withColumn("rule", F.explode(candidates))
    )
    matches = url_candidates.withColumn("key", F.col("rule.key")).join(
        entries, "key", "semi"
    )
    best_matches = materialize(
        matches.groupBy("host", "path").agg(F.max("rule").alias("rule"))
    )
    return pages.drop("rule").join(best_matches, ["host", "path"], "left")
