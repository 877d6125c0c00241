"""Test line deduplication and content-defined chunking against a reference implementation. All data is synthetic."""

import random
from itertools import accumulate, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.line_dedup import chunk_spans, remove_repeated_chunks
from tests.builders import rows, settings
from tests.llm.corpus import make_documents_df, generate_words, get_query_plan

RESULT_COLUMNS = ("doc_id", "text", "removed_chunks", "removed_lines")


def reference_chunks(lines, min_lines, window):
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
    rolling = [2**63] * len(lines)
    for i in range(len(lines)):
        for lag in range(min(window, i + 1)):
            rolling[i] ^= (
                hashes[i - lag] << lag | hashes[i - lag] >> (64 - lag)
            ) % 2**64
    boundaries = []
    for pos in range(min_lines, len(lines) - min_lines + 1):
        current = rolling[pos - 1]
        neighbours = (
            rolling[pos - min_lines : pos - 1] + rolling[pos : pos + min_lines - 1]
        )
        if current < min(neighbours) or (
            set(neighbours) == {current} and pos % min_lines == 0
        ):
            boundaries.append(pos)
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def reference_dedup(docs, min_lines=2, window=2):
    first_seen, result = {}, []
    for doc_id, text in docs:
        lines, removed = text.split("\n"), set()
        chunks = list(
            pairwise(
                accumulate(
                    map(len, reference_chunks(lines, min_lines, window)), initial=0
                )
            )
        )
        nonblank = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for start, end in sorted(
            chunks
            + [
                (first, last + 1)
                for first, last in zip(nonblank, nonblank[min_lines - 1 :])
            ]
        ):
            block = tuple(lines[start:end])
            first_id, first_end = first_seen.setdefault(block, (doc_id, end))
            is_eligible = sum(bool(line.strip(" \t\r")) for line in block) >= min_lines
            if is_eligible and (first_id != doc_id or first_end <= start):
                removed.update(range(start, end))
        retained = [line for i, line in enumerate(lines) if i not in removed]
        result.append(
            (
                doc_id,
                "\n".join(retained),
                sum(not removed.isdisjoint(range(*span)) for span in chunks),
                len(removed),
            )
        )
    return result


@pytest.mark.parametrize(("least", "window"), [(2, 2), (3, 4)])
def test_removes_only_later_duplicates(spark, least, window):
    rng = random.Random(1)
    blocks = [generate_words(seed, rng.randint(1, 25)) for seed in range(12)] + [
        ["", " ", ""],
        ["same"] * 12,
    ]
    texts = [
        "\n".join(
            line
            for block in (generate_words(-n, n % 4), *rng.choices(blocks, k=3))
            for line in block
        )
        for n in range(100, 160)
    ]
    docs = list(
        enumerate(
            [
                *texts,
                "one line",
                "one line",
                "\n".join(generate_words(0, 10_000) * 2),
                *texts[:1] * 40,
            ]
        )
    )
    expected = reference_dedup(docs, least, window)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            rows(
                remove_repeated_chunks(make_documents_df(spark, docs), least, window),
                *RESULT_COLUMNS,
            )
            == expected
        )
    assert expected[61][1] == "one line" and expected[62][3] > 9900


@pytest.mark.parametrize(("least", "gap"), [(2, "\n"), (2, "\n\n"), (3, "\n")])
def test_fully_removes_short_duplicate_passages_in_different_contexts(
    spark, least, gap
):
    texts, expected = [], []
    for passage_id in range(120):
        num_lines = passage_id % 6 + 1
        passage = gap.join(f"passage {passage_id} line {i}" for i in range(num_lines))
        for copy in range(2):
            before, after = (
                [f"{side} {passage_id} {copy} {i}" for i in range(passage_id % 5)]
                for side in "ab"
            )
            texts.append("\n".join([*before, passage, *after]))
            expected.append(
                "\n".join(before + after) if copy and num_lines >= least else texts[-1]
            )
    result_df = remove_repeated_chunks(
        make_documents_df(spark, enumerate(texts)), least
    )
    assert rows(result_df, "doc_id", "text") == list(enumerate(expected))


def test_keeps_first_occurrence_of_self_overlapping_passage(spark):
    result_df = remove_repeated_chunks(
        make_documents_df(
            spark, enumerate(["a\na\na", "b\nb\nb\nb\nb", "c\nd\nc\nd\nc\ne"])
        )
    )
    assert rows(result_df, "doc_id", "text") == [
        (0, "a\na\na"),
        (1, "b\nb"),
        (2, "c\nd\ne"),
    ]


def test_inserted_line_affects_only_nearby_chunk_boundaries(spark):
    lines = generate_words(3, 300)
    docs_df = make_documents_df(
        spark, [(0, "\n".join(lines)), (1, "\n".join(["new", *lines]))]
    )
    (_, before), (_, after) = rows(
        docs_df, "doc_id", chunk_spans(F.split("text", "\n"))
    )
    later_starts = {chunk["start"] for chunk in before if chunk["start"] > 4}
    assert (
        later_starts == {chunk["start"] - 1 for chunk in after if chunk["start"] > 5}
        and 80 < len(later_starts) < 120
    )
    assert min(chunk["size"] for chunk in before) == 2


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    result_df = remove_repeated_chunks(
        make_documents_df(spark, enumerate(["a\nb", "a\nB", "a\nb"]))
    )
    assert rows(result_df, "doc_id", "text") == [(0, "a\nb"), (1, "a\nB"), (2, "")]


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "a\nb"),
            (3, "a\nb"),
            (3, "a\nb"),
            (3, "c\nd"),
            (3, "c\nd"),
        ],
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            ("document", "chunks", "removed_chunks", "removed_lines"), F.lit("x")
        )
    )
    result_df = remove_repeated_chunks(docs_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        "document",
        "chunks",
        "removed_chunks",
        "removed_lines",
    ]
    assert rows(result_df, *RESULT_COLUMNS) == [
        (None, "a\nb", 0, 0),
        (1, None, 0, 0),
        (2, "", 0, 0),
        *[(3, "", 1, 2)] * 2,
        *[(3, "c\nd", 0, 0)] * 2,
    ]
    assert remove_repeated_chunks(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="at least 2 lines"):
        remove_repeated_chunks(docs_df, min_lines=1)


def test_query_matches_reference_without_python_udfs(spark, data_dir, capsys):
    result_df = queries.deduplicated_lines(spark, data_dir)
    assert not any(
        keyword in get_query_plan(result_df, capsys)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert rows(result_df) == reference_dedup(
        rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
