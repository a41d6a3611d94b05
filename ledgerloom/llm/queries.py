"""Queries that run each operator on a full table in a data directory, with production parameters.

Large outputs, such as token ids and payloads, are reported as sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe
from ledgerloom.llm.chosen_path import ChosenPathJoin
from ledgerloom.llm.language import train_language_identifier
from ledgerloom.llm.nearest import NearestNeighbourSearch, build_index
from ledgerloom.llm.nn_descent import NeighbourDescent
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.suffix_dedup import find_duplicate_spans
from ledgerloom.llm.tasks import Workspace
from ledgerloom.llm.token_cache import ID_TYPE, vocabulary_path
from ledgerloom.llm.toxicity import train_toxicity
from ledgerloom.llm.warc import WebArchive
from ledgerloom.scratch import new_scratch_path
from ledgerloom.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which no model is trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, at 0.8 similarity on five-word shingles."""
    return ChosenPathJoin().classes(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks, each a full sequence of power-of-two length up to 2048 tokens."""
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path, END_OF_DOCUMENT
    )
    return describe_chunks(chunks).drop("ids")


def describe_chunks(chunks: DataFrame) -> DataFrame:
    """Return packed chunks with a checksum of their token ids and an offset, which is always 0."""
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and summarise the removed and retained bytes per document."""
    return find_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and digests."""
    ranks_path = vocabulary_path(BYTE_RANKS, tokenizer_dir)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks_path
    )
    return bpe.decode(encoded.drop("text"), ranks_path).selectExpr(
        "doc_id",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and component, at 0.93 cosine similarity within its label."""
    return NeighbourDescent().duplicates(read_table(spark, data_dir, "embeddings"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back via the index, and return payload sizes and digests."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(pages)
    summaries = archive.read(archive.captures_of_pages(pages)).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )
    records = Workspace(spark, "records").keep(summaries)
    responses = records.filter("refers_to IS NULL")
    payloads = responses.selectExpr(
        "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = records.select("page_id", "record_type", "refers_to").join(
        payloads, "refers_to"
    )
    return responses.unionByName(revisits)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return model.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_windows",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the training split and predict every document's language."""
    documents = read_table(spark, data_dir, "documents")
    identifier = train_language_identifier(documents.filter(~is_held_out()))
    return identifier.identify(documents.select("doc_id", "text")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "accepted",
        "bits",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all vectors for each ``vec_id`` divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NearestNeighbourSearch().nearest(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )
