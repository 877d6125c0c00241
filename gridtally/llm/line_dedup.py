"""Deduplicate blocks of lines across a corpus using only built-in Spark expressions.

Content-defined chunking splits each text into chunks of whole lines at local minima of a rolling hash of its line
hashes. A boundary depends on the surrounding lines rather than their position, so a block shared by two documents
is chunked identically in both, except near its ends. To cover those ends, and blocks too short to contain a whole
chunk, the shortest qualifying passage starting at each line is also checked. Hashes only identify candidate
duplicates; content is compared byte for byte before removal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.scratch import drop_materialized, materialize

CHUNKS_SCHEMA = "array<struct<start int, size int>>"
RESULT_COLUMNS = ("text", "removed_chunks", "removed_lines")


def remove_repeated_chunks(
    documents: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove later occurrences of duplicate blocks from ``text``, and add ``removed_chunks`` and ``removed_lines``.

    Lines are delimited by ``\\n`` and are blank if they contain only whitespace. Any block of at least ``min_lines``
    non-blank lines that occurred earlier is removed, from its first non-blank line to its last, regardless of the
    surrounding text. Adjacent blank lines are removed if they belong to a duplicate chunk with that many non-blank
    lines. The rolling hash covers ``window`` lines. A chunk has at least ``min_lines`` lines and
    ``2 * min_lines - 1`` on average; ``removed_chunks`` counts the chunks with at least one line removed.

    The first occurrence is the earliest one in the document with the lowest ``doc_id``, with nulls ordered first.
    An occurrence that overlaps the first is not a duplicate, and the first occurrence of a line is always kept. Rows
    with the same id and text are treated as one document and get the same result. Null and empty texts pass through
    unchanged, a text with all lines removed becomes empty, and each input row produces one output row. Existing
    columns with the same names as the result columns are overwritten.
    """
    if min_lines < 2 or not 1 <= window <= 64:
        raise ValueError("a chunk needs at least 2 lines, and the window 1 to 64")
    duplicates = _find_duplicate_spans(
        documents.select(_document_key().alias("document"), "text"), min_lines, window
    )

    # Reuse the two result column names for the join to avoid collisions with other input columns.
    result = documents.drop("removed_chunks").withColumn(
        "removed_lines", _document_key()
    )
    result = result.join(
        _with_shuffle_join_hint(duplicates.toDF("removed_lines", "removed_chunks")),
        "removed_lines",
        "left",
    )
    spans = F.coalesce("removed_chunks", F.array().cast(CHUNKS_SCHEMA))
    unchanged = F.struct(
        "text", F.lit(0).alias("removed_chunks"), F.lit(0).alias("removed_lines")
    )
    deduplicated = F.when(
        F.size(spans) > 0, _remove_spans(spans, min_lines, window)
    ).otherwise(unchanged)
    result = result.drop("removed_lines").withColumn("removed_chunks", deduplicated)
    return result.withColumns(
        {name: F.col("removed_chunks")[name] for name in RESULT_COLUMNS}
    )


def _remove_spans(spans: Column, min_lines: int, window: int) -> Column:
    """Remove ``spans``, which may overlap, from ``text`` and return a struct of ``RESULT_COLUMNS``."""
    line_ranges = F.transform(
        spans, lambda span: F.sequence(span["start"], _last_line(span))
    )

    def build_result(lines: Column, removed: Column) -> Column:
        remaining = F.transform(
            F.array_except(_line_numbers(lines), removed),
            lambda n: F.element_at(lines, n),
        )
        starts = F.transform(
            chunk_spans(lines, min_lines, window),
            lambda s: F.array_repeat(s["start"], s["size"]),
        )
        affected = _let(
            F.flatten(starts),
            lambda chunk_ids: F.transform(
                removed, lambda n: F.element_at(chunk_ids, n)
            ),
        )
        values = (
            F.array_join(remaining, "\n"),
            F.size(F.array_distinct(affected)),
            F.size(removed),
        )
        return F.struct(
            *(value.alias(name) for name, value in zip(RESULT_COLUMNS, values))
        )

    line_numbers = F.array_distinct(F.flatten(line_ranges))
    return _let(
        F.split("text", "\n"),
        lambda lines: _let(line_numbers, lambda removed: build_result(lines, removed)),
    )


def _find_duplicate_spans(texts: DataFrame, min_lines: int, window: int) -> DataFrame:
    """Find chunks and passages whose exact bytes occur earlier in the corpus.

    Returns one row per affected ``document``, with the duplicate spans in ``chunks``.
    """

    def with_hash(chunk: Column, lines: Column) -> Column:
        return F.struct(chunk.alias("chunk"), F.xxhash64(lines).alias("hash"))

    def with_content(chunk: Column, lines: Column) -> Column:
        return F.struct(
            chunk.alias("chunk"),
            F.array_join(lines, "\n").cast("binary").alias("content"),
        )

    all_chunks = _transform_chunks(
        lambda lines: _candidate_spans(lines, min_lines, window), with_hash
    )
    hashed = materialize(texts.select("document", F.inline(all_chunks)))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().where("count > 1").select("hash")
    )
    candidates = _collect_chunks_by_document(
        hashed.join(_with_shuffle_join_hint(duplicate_hashes), "hash", "semi")
    )
    drop_materialized(hashed, duplicate_hashes)
    candidate_chunks = _transform_chunks(lambda _: F.col("chunks"), with_content)
    contents = materialize(
        texts.join(_with_shuffle_join_hint(candidates), "document").select(
            "document", F.inline(candidate_chunks)
        )
    )

    content_hash = F.xxhash64("content").alias("hash")
    originals = contents.groupBy("content").agg(
        F.min(F.struct("document", "chunk")).alias("first")
    )
    originals = originals.select("first", content_hash.alias("first_hash"))
    overlaps_original = (
        (F.col("document") == F.col("first.document"))
        & (F.col("hash") == F.col("first_hash"))
        & F.col("chunk.start").between(
            F.col("first.chunk.start"), _last_line(F.col("first.chunk"))
        )
    )
    spans = contents.select("document", "chunk", content_hash)
    duplicates = _collect_chunks_by_document(
        spans.join(_with_shuffle_join_hint(originals), overlaps_original, "anti")
    )
    drop_materialized(candidates, contents)
    return duplicates


def _candidate_spans(lines: Column, min_lines: int, window: int) -> Column:
    """Return the passages and chunks with at least ``min_lines`` non-blank lines.

    Each span is listed only once; otherwise it would be flagged as a candidate duplicate of itself.
    """

    def is_longer_than_passage(chunk: Column) -> Column:
        non_blank_count = F.size(
            F.filter(F.slice(lines, chunk["start"], chunk["size"]), _is_non_blank)
        )
        is_trimmed = _is_non_blank(F.element_at(lines, chunk["start"])) & _is_non_blank(
            F.element_at(lines, _last_line(chunk))
        )
        return non_blank_count >= min_lines + is_trimmed.cast("int")

    chunks = F.filter(chunk_spans(lines, min_lines, window), is_longer_than_passage)
    return F.concat(chunks, _passage_spans(lines, min_lines))


def _passage_spans(lines: Column, min_lines: int) -> Column:
    """Return a span for each sliding window of ``min_lines`` non-blank lines, including blank lines in between."""

    def build_spans(non_blank: Column) -> Column:
        def build_span(start: Column, i: Column) -> Column:
            return F.struct(
                start.alias("start"),
                (F.get(non_blank, i + min_lines - 1) - start + 1).alias("size"),
            )

        return F.filter(
            F.transform(non_blank, build_span), lambda span: span["size"].isNotNull()
        )

    return _let(
        F.filter(_line_numbers(lines), lambda n: _is_non_blank(F.element_at(lines, n))),
        build_spans,
    )


def chunk_spans(lines: Column, min_lines: int = 2, window: int = 2) -> Column:
    """Split an array of lines into content-defined chunks, each with a 1-based ``start`` line and a ``size``."""
    line_count = F.size(lines)

    def rolling_hash(hashes: Column) -> Column:
        """Compute the cyclic polynomial hash (buzhash) of the ``window`` lines ending at each line."""

        def hash_window(acc: Column, i: Column) -> Column:
            for lag in range(1, window):
                previous = F.coalesce(F.get(hashes, i - lag), F.lit(0))
                acc = acc.bitwiseXOR(
                    F.shiftleft(previous, lag).bitwiseOR(
                        F.shiftrightunsigned(previous, 64 - lag)
                    )
                )
            return acc

        return F.transform(hashes, hash_window)

    def find_boundaries(hashes: Column) -> Column:
        def get_boundary(current: Column, i: Column) -> Column:
            is_min = (i + 1).between(min_lines, line_count - min_lines)
            is_flat = is_min & ((i + 1) % min_lines == 0)
            for offset in range(1, min_lines):
                left = F.get(hashes, i - offset)
                right = F.get(hashes, i + offset)
                is_min = is_min & (current < left) & (current < right)
                is_flat = is_flat & (current == left) & (current == right)
            # A run of identical lines has no local minimum, so split it at fixed intervals instead.
            return F.when(is_min | is_flat, i + 1)

        return F.filter(
            F.transform(hashes, get_boundary), lambda boundary: boundary.isNotNull()
        )

    def to_spans(boundaries: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), boundaries)
        ends = F.concat(boundaries, F.array(line_count))
        return F.zip_with(
            starts, ends, lambda start, end: F.struct(start + 1, end - start)
        ).cast(CHUNKS_SCHEMA)

    return _let(
        _let(
            _let(F.transform(lines, lambda line: F.xxhash64(line)), rolling_hash),
            find_boundaries,
        ),
        to_spans,
    )


def _transform_chunks(
    get_spans: Callable[[Column], Column], func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(span, span_lines)`` to each span that ``get_spans`` returns for the lines of ``text``."""

    def transform_spans(lines: Column) -> Column:
        return F.transform(
            get_spans(lines),
            lambda span: func(span, F.slice(lines, span["start"], span["size"])),
        )

    return _let(F.split("text", "\n"), transform_spans)


def _is_non_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def _line_numbers(lines: Column) -> Column:
    return F.sequence(F.lit(1), F.size(lines))


def _last_line(span: Column) -> Column:
    return span["start"] + span["size"] - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _document_key() -> Column:
    """Build the document join key. Using a struct lets rows with a null id match."""
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def _with_shuffle_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the texts or broadcasting ``df``, which grows with the corpus."""
    return df.hint("shuffle_hash")


def _collect_chunks_by_document(chunks: DataFrame) -> DataFrame:
    return materialize(
        chunks.groupBy("document").agg(F.collect_set("chunk").alias("chunks"))
    )
