"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. All stages but
the last preserve their input columns, regardless of name. Edge cases: null, empty or letterless
text passes the toxicity filter but is dropped by the language filter; near-duplicate removal also
drops rows with a null ``doc_id`` and merges duplicate ids; nulls in other columns are preserved;
and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.chosen_path import ChosenPathJoin
from ledgerloom.llm.language import train_language_identifier
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.queries import (
    END_OF_DOCUMENT,
    WORD_TOKENIZER,
    describe_chunks,
    is_held_out,
)
from ledgerloom.llm.suffix_dedup import remove_duplicate_spans
from ledgerloom.llm.tasks import Workspace
from ledgerloom.llm.token_cache import vocabulary_path
from ledgerloom.llm.toxicity import train_toxicity
from ledgerloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and keep documents scoring below 0.5."""
    model = train_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return _filter_documents(docs, model.score, "score < 0.5")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified as one of the languages in the corpus's ``lang`` column."""
    identifier = train_language_identifier(docs.filter(~is_held_out()))
    return _filter_documents(docs, identifier.identify, "accepted")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return ChosenPathJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, and recompute ``n_chars`` if present."""
    trimmed = remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return trimmed
    return trimmed.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token id sequences whose lengths are powers of two."""
    return describe_chunks(
        pack_documents(docs, vocabulary_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    )


FILTER_STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    workspace = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in FILTER_STAGES:
        previous = docs
        docs = workspace.keep(stage(spark, docs, sf_dir))
        workspace.release(previous)
    return docs


def _filter_documents(
    docs: DataFrame, predict: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """The rows that pass. Their other columns go by number meanwhile, so that none is replaced."""
    aliases = [
        name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)
    ]
    return (
        predict(docs.toDF(*aliases))
        .filter(condition)
        .select(aliases)
        .toDF(*docs.columns)
    )
