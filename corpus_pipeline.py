"""Corpus preprocessing: toxicity filtering, line and near-duplicate removal, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the documents, labels and
benchmark tables. All stages except the last preserve the input columns. Documents with null or empty text
pass every filter and produce no tokens. See the operators' docstrings for how null and duplicate ids are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import decontamination, line_dedup, near_dedup, queries, toxicity
from gridtally.scratch import drop_materialized, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and keep documents scoring below the threshold."""
    return docs.where(
        queries.fit_toxicity(docs, sf_dir).score(F.col("text")) < toxicity.THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each chunk of lines, update ``n_chars`` and drop documents this leaves empty."""
    other_cols = F.struct(
        *(docs[name] for name in docs.columns if name != "text")
    ).alias("others")
    deduped_df = line_dedup.remove_repeated_chunks(
        docs.select("doc_id", "text", other_cols)
    )
    changed = F.col("removed_chunks") > 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(changed, F.length("text")).otherwise(F.col("others.n_chars")),
    }
    filtered_df = deduped_df.where(~changed | (F.col("text") != ""))
    return filtered_df.select(
        *(updates.get(name, F.col("others")[name]).alias(name) for name in docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents with at least 80% similarity on five-word shingles."""
    return near_dedup.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return decontamination.remove_contaminated_documents(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and ``n_tokens``, and whether decoding reproduces the original text."""
    text = F.coalesce("text", F.lit(""))
    token_ids = F.col("tokens.ids")
    tokens = queries.load_tokenizer(spark).round_trip(text).alias("tokens")
    return docs.select("doc_id", F.xxhash64(text).alias("checksum"), tokens).select(
        "doc_id",
        token_ids.alias("token_ids"),
        F.size(token_ids).cast("long").alias("n_tokens"),
        (F.xxhash64("tokens.decoded") == F.col("checksum")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
