"""Indexed web archives that store pages as WARC records, deduplicated by payload.

An archive is a directory. ``records`` holds the ``.warc.gz`` files, with one gzip member per record
to allow random access, and ``index`` holds the ``capture_index``. Tasks open these files directly,
so the directory must be on a file system accessible to both Spark and Arrow.
"""

from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import slice_batches
from ledgerloom.llm.block_files import BlockReader, BlockWriter
from ledgerloom.llm.capture_index import (
    LOCATION_SCHEMA,
    CaptureIndex,
    domain_prefixes,
    url_key,
    url_prefixes,
)
from ledgerloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Workspace,
    skew_join_aggregate,
    map_batches,
    deduplicate_by_key,
    get_shuffle_partitions,
)
from ledgerloom.llm.warc_records import build_page_record, parse_record, target_uri
from ledgerloom.storage import Storage

_RECORD_SCHEMA = "page_id long, url string, record_type string, digest string, refers_to long, payload binary"
_CHUNK_BYTES = 4 << 20


class WebArchive:
    """Reader and writer for the WARC archive in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Storage(spark, folder).absolute(folder)
        self._records = f"{self._folder}/records"
        self._index = CaptureIndex(f"{self._folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
        block_lines: int = 1000,
    ) -> None:
        """Write each ``page_id`` with its ``url`` and UTF-8 ``html`` to an empty directory.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id gets
        a response record and the rest get revisit records. Null html becomes an empty payload, and
        a page without a URL is archived as ``urn:page:{page_id}``. Rows with a null id are dropped,
        ids are deduplicated, and other columns are ignored. The archive exists only once its index
        is committed.
        """
        spark = pages.sparkSession
        if Storage(spark, self._folder).has_files(self._folder):
            raise FileExistsError(self._folder)
        warc_date = (
            f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_records(batches: Batches) -> Iterator[pa.Table]:
            with BlockWriter(self._records, ".warc.gz", file_bytes) as writer:
                for batch in slice_batches(batches, "payload", SLICE_BYTES):
                    captures = []
                    for page in batch.to_pylist():
                        location = writer.append(build_page_record(page, warc_date))
                        uri = target_uri(page["page_id"], page["url"])
                        metadata = {
                            name: page[name]
                            for name in ("page_id", "record_type", "digest")
                        }
                        captures.append(
                            {"key": url_key(uri), "url": uri}
                            | metadata
                            | location._asdict()
                        )
                    yield pa.Table.from_pylist(captures)

        with Workspace(spark, "captures") as workspace:
            marked_pages = _mark_revisits(pages, min_revisit_bytes, workspace)
            captures = map_batches(
                marked_pages,
                write_records,
                f"key string, page_id long, {LOCATION_SCHEMA}",
            )
            self._index.write(workspace.keep(captures), block_lines)

    def captures_of_pages(self, pages: DataFrame) -> DataFrame:
        """Look up record locations by ``page_id`` and ``url``; unknown pages are omitted."""
        lookup_keys = pages.filter("page_id IS NOT NULL").select("page_id", "url")
        return self._index.find(
            lookup_keys,
            lambda page_id, url: url_prefixes(target_uri(page_id, url), page_id),
        )

    def captures_of_urls(self, urls: DataFrame) -> DataFrame:
        """Look up all record locations for each ``url``, matching on its canonical form."""
        return self._index.find(urls.select("url").dropna(), url_prefixes)

    def captures_of_domains(self, domains: DataFrame) -> DataFrame:
        """Look up all record locations for each ``domain`` and its subdomains."""
        return self._index.find(domains.select("domain").dropna(), domain_prefixes)

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the records for the given captures, using range reads in file order.

        Columns: ``page_id``, ``url``, ``record_type``, the payload's ``digest``, and either the
        ``payload`` or, for a revisit, the original page id in ``refers_to``.
        """

        def read_records(batches: Batches) -> Iterator[pa.Table]:
            records, buffered_bytes = [], 0
            with closing(BlockReader(self._records)) as reader:
                for location in (row for batch in batches for row in batch.to_pylist()):
                    content = reader.read(**location)
                    records.append(parse_record(content))
                    if (buffered_bytes := buffered_bytes + len(content)) >= SLICE_BYTES:
                        yield pa.Table.from_pylist(records)
                        records, buffered_bytes = [], 0
            yield pa.Table.from_pylist(records)

        locations = captures.select("file", "offset", "length")
        # Location rows are tiny but their records are not, so AQE must not coalesce the partitions.
        num_partitions = get_shuffle_partitions(captures.sparkSession)
        partitioned = locations.repartition(
            num_partitions, "file", F.expr(f"offset div {_CHUNK_BYTES}")
        )
        return map_batches(
            partitioned.sortWithinPartitions("file", "offset"),
            read_records,
            _RECORD_SCHEMA,
        )


def _mark_revisits(
    pages: DataFrame, min_revisit_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return pages with their payload and record type. Duplicates are detected by digest only."""
    pages = deduplicate_by_key(pages.select("page_id", "url", "html"), "page_id")
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    hashed_pages = payloads.selectExpr(
        "*", "length(payload) AS size", "sha2(payload, 256) AS digest"
    )
    candidates = hashed_pages.filter(F.col("size") >= min_revisit_bytes)
    digests = workspace.keep(candidates.select("page_id", "url", "digest"))
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"),
        F.min_by("url", "page_id").alias("refers_to_url"),
        F.count("*").alias("copies"),
    )
    with_originals = skew_join_aggregate(
        digests, originals.filter("copies > 1"), ["digest"]
    )
    duplicates = with_originals.filter("page_id != refers_to")
    revisits = workspace.keep(
        duplicates.select("page_id", "refers_to", "refers_to_url")
    )
    record_type = F.expr("if(refers_to IS NULL, 'response', 'revisit')")
    return hashed_pages.join(revisits, "page_id", "left").withColumn(
        "record_type", record_type
    )
