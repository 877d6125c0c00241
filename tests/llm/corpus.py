"""Test corpus builders. All texts are synthetic, and some are deliberate edge cases."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridtally.sources.tables import create_local_df

SYLLABLES = "ba be bi bo bu ka ke ki ko ku fa fe fi fo fu ga ge gi go gu ha he hi ho hu va ve vi vo vu za ze zi".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def make_documents_df(
    spark: SparkSession, documents: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, documents, "doc_id long, text string").coalesce(2)


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
            if re.search(rf"\b{name}\b", statement):
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
