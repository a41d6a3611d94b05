"""Tests for each stage of the corpus pipeline, using synthetic documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import random_text, table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, toxic int"


def make_clean_text(seed: int, n_words: int = 80) -> str:
    return random_text(seed, n_words, "abcdefgh")


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean_texts = {n: make_clean_text(n) for n in range(150)}
    # Synthetic vocabulary: "grelnik" represents an insult.
    toxic_texts = {
        200
        + n: f"{make_clean_text(200 + n, 40)} grelnik {make_clean_text(-200 - n, 40)}"
        for n in range(30)
    }
    unknown_lang_texts = {
        300: random_text(300, 80, "stuvwxyz"),
        301: None,
        302: "",
        303: "12345",
    }
    duplicate_texts = {
        400: clean_texts[1],
        401: f"{clean_texts[2]} {make_clean_text(401, 2)}",
    }
    repeated_span_texts = {
        500: f"{make_clean_text(500)}\n{clean_texts[3]}\n{make_clean_text(501, 30_000)}"
    }
    all_texts = (
        clean_texts
        | toxic_texts
        | unknown_lang_texts
        | duplicate_texts
        | repeated_span_texts
    )
    rows = [
        (n, text, None if n in unknown_lang_texts else "xx", None, None)
        for n, text in all_texts.items()
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, rows[0], (None, make_clean_text(999))], DOCUMENT_SCHEMA)
    )
    table(
        spark,
        [(n, int(n in toxic_texts)) for n in clean_texts | toxic_texts],
        LABEL_SCHEMA,
    ).write.parquet(f"{tmp_path}/labels")

    input_dtypes = docs_df.dtypes
    remaining_ids = {*all_texts, None}
    dropped_ids_by_stage = [
        set(toxic_texts),
        set(unknown_lang_texts),
        {*duplicate_texts, None},
        set(),
        set(),
    ]
    stage_outputs = []
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.FILTER_STAGES, dropped_ids_by_stage, strict=True
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs_df := spark.read.parquet(f"{tmp_path}/{name}"))
        remaining_ids -= dropped_ids
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids

    assert all(df.dtypes == input_dtypes for df in stage_outputs[:-1])
    deduplicated_df = (
        stage_outputs[3]
        .filter(F.col("n_chars") == F.length("text"))
        .select("doc_id", "text")
    )
    expected = clean_texts | {500: repeated_span_texts[500].replace(clean_texts[3], "")}
    assert sorted(deduplicated_df.collect()) == sorted(expected.items())
    token_counts_df = docs_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum("length").alias("packed")
    )
    assert token_counts_df.filter("packed != doc_tokens").isEmpty()


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents")
    table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
