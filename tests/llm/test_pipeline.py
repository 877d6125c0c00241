"""Test the corpus pipeline end to end on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridtally.llm import queries
from gridtally.scratch import materialize
from gridtally.sources.tables import create_local_df
from tests.builders import column, rows
from tests.llm.corpus import make_documents_df, generate_words, generate_text

FOOTER = "\n".join(f"{word} line" for word in generate_words("footer", 30))
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 20)} stupid {generate_text(-doc_id - 1000, 20)} idiot"
    for doc_id in range(100, 130)
}
CLEAN_DOCS = {doc_id: generate_text(doc_id, 50) for doc_id in range(100)} | {
    200: None,
    201: "",
    None: generate_text("no id", 50),
}
INJECTED_DOCS = {
    300: f"{generate_text(300, 80)}\n{FOOTER}",
    301: f"{generate_text(301, 80)}\n{FOOTER}",
    302: f"{generate_text(300, 80)}\n{FOOTER}",
    303: f"{CLEAN_DOCS[7]} more",
    304: f"{generate_text(304, 50)} {generate_text('question', 20)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    extra_columns = dict.fromkeys(
        ("score", "removed_lines", "others", "kept"), F.lit("x")
    ) | {"n_chars": F.length("text")}
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(125)]
    tables = {
        "documents": make_documents_df(
            spark,
            [*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), (5, CLEAN_DOCS[5])],
        ).withColumns(extra_columns),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, generate_text("question", 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, folder):
    docs_df = original_df = queries.read_table(spark, folder, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        ids_before, docs_df = set(column(docs_df, "doc_id")), materialize(
            stage(spark, docs_df, folder)
        )
        removed_ids.append(ids_before - set(column(docs_df, "doc_id")))
        assert docs_df.dtypes == original_df.dtypes
    assert removed_ids == [set(TOXIC_DOCS), {302}, {303}, {304}]
    texts = dict(rows(docs_df, "doc_id", "text"))
    assert (
        texts == CLEAN_DOCS | {300: INJECTED_DOCS[300], 301: texts[301]}
        and texts[301].count("\n") < 10
    )
    assert docs_df.where(
        "n_chars != length(text) OR removed_lines != 'x' OR others != 'x'"
    ).isEmpty()

    encoded_df = corpus_pipeline.encode(spark, docs_df, folder)
    decoded_col = queries.load_tokenizer(spark).decode(F.col("token_ids"))
    assert rows(encoded_df, "doc_id", decoded_col, "round_trip") == [
        (doc_id, text or "", True) for doc_id, text in rows(docs_df, "doc_id", "text")
    ]


def test_empty_corpus_returns_empty_result(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
        and result_df.isEmpty()
    )
