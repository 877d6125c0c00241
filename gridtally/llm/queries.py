"""Queries that apply the corpus operators to a directory of Parquet tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import (
    bpe,
    decontamination,
    katz,
    line_dedup,
    max_score,
    near_dedup,
    personal_data,
    toxicity,
    url_filter,
    warc,
)
from gridtally.scratch import materialize, create_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Crawl policy rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Blocklist of tracking, adult, gambling and spam sites, applied when no policy rule matches.
BLOCKED_SITES = (
    "ads-track.example.com",
    "adult-x.example.com",
    "casino-win.example.net",
    "cheap-pills.example.com",
    "cheap-pills.example.net",
    "free-bets.example.net",
    "spam-farm.example.org",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: documents, labels, benchmark, pages or embeddings."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query, intended for small tables."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``num_folds`` that is excluded from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 1,
        F.lit(False),
    )


def fit_toxicity(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents outside the held-out third."""
    return toxicity.fit(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(~is_held_out(3)),
    )


def load_tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_rank_file(
        spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    documents = read_table(spark, data_dir, "documents")
    score = fit_toxicity(documents, data_dir).score(F.col("text"))
    scored = documents.select(
        "doc_id", is_held_out(3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination, and report the item with the highest coverage."""
    documents = read_table(spark, data_dir, "documents")
    pairs = decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    match_stats = pairs.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias("item_id"),
    )
    joined = documents.select("doc_id").join(materialize(match_stats), "doc_id", "left")
    contaminated = F.col("coverage").isNotNull().alias("contaminated")
    return joined.select(
        "doc_id", contaminated, "n_items", "coverage", "item_id"
    ).fillna(0, ["n_items", "coverage"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the crawl rules, falling back to the site blocklist."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["verdict", "host", "path"])
    )
    blocklist = spark.createDataFrame(pa.table({"host": BLOCKED_SITES}))
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), rules, blocklist
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_site"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of every hundredth embedding by quantized inner product, excluding itself."""
    vectors = max_score.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    return max_score.top_k(
        vectors.where(F.col("id") % 100 == 0), vectors
    ).withColumnRenamed("id", "vec_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model and a unigram baseline, both fit on the 80% training split."""
    model, scores = katz.fit_and_score(
        read_table(spark, data_dir, "documents"), ~is_held_out(5)
    )
    return scores.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, read them back, and return the payload metadata of each assembled capture."""
    folder = f"{create_scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.assemble_captures(warc.read_records(spark, folder)).select(
        warc.get_metadata_field(F.col("metadata"), "page-id")
        .cast("long")
        .alias("page_id"),
        F.coalesce("original.response.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.response.payload_sha1", "response.payload_sha1").alias(
            "payload_digest"
        ),
        F.col("response.type").alias("record_type"),
        warc.get_metadata_field(F.col("original.metadata"), "page-id")
        .cast("long")
        .alias("refers_to"),
        F.size("requests").alias("n_requests"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a digest of the four core kinds."""
    core_kinds = [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles have a Jaccard similarity of at least 0.8."""
    documents = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicate_groups(
        documents, near_dedup.Settings(shingle_words=4)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of the token ids and the decoded text."""

    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in rows
            ],
            pa.string(),
        )

    round_trip = load_tokenizer(spark).round_trip(F.col("text")).alias("tokens")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            "tokens.ids",
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
        .withColumns(
            {"n_tokens": F.size("ids").cast("long"), "ids_sha256": digest("ids")}
        )
        .select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text, removing blocks of lines that appeared earlier in the corpus."""
    return line_dedup.remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
