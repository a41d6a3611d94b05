"""A two-level index for looking up web archive captures by URL, host or domain.

The lower level has one line per capture, ``{url key} {page id} {JSON}``, globally sorted across
shards and stored in compressed blocks. The upper level is a sparse index of each block's first and
last key. A lookup searches the sparse index, then reads and searches only the candidate blocks.
"""

import math
import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import lru_cache
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.block_files import BlockReader, BlockWriter
from ledgerloom.llm.tasks import (
    Batches,
    map_batches,
    map_cogroups,
    get_shuffle_partitions,
)

LOCATION_SCHEMA = "url string, record_type string, digest string, file string, offset long, length long"

_DIRECTORY_SCHEMA = (
    "shard string, offset long, length long, first_key string, last_key string"
)
_SHARD_LINES = 500_000
_MAX_SHARDS = 100_000
_MAX_KEY_SENTINEL = "\x7f"
_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def percent_encode_url(url: str) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=string.punctuation)


def url_key(url: str) -> str:
    """The sort key of a URL: ``http://www.Example.com/a?z=1&b=2`` is ``com,example)/a?b=2&z=1``.

    Case, scheme, user, a leading ``www``, a default port, the order of the query and the fragment
    are ignored. What is no URL with a host is its own key.
    """
    normalized = percent_encode_url(url).lower()
    if not (match := _URL_PATTERN.fullmatch(normalized)):
        return normalized
    scheme, host, port, path, query = match.groups("")
    port = "" if port in (":", _DEFAULT_PORTS.get(scheme)) else port
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{_host_key(host)}{port}){path or '/'}{sorted_query}"


def _host_key(host: str) -> str:
    return ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))


class CaptureIndex:
    """A capture index stored under ``folder``, a URI that executors must be able to access."""

    def __init__(self, folder: str) -> None:
        self._blocks = f"{folder}/blocks"
        self._directory = f"{folder}/directory"

    def write(self, captures: DataFrame, block_lines: int) -> None:
        """Build the index from ``key``, ``page_id`` and the ``LOCATION_SCHEMA`` columns.

        The sort key includes the page ID, so captures of a hot URL are spread across shards.
        """
        num_shards = max(
            get_shuffle_partitions(captures.sparkSession),
            captures.count() / _SHARD_LINES,
        )
        location = F.struct(
            *(column.split()[0] for column in LOCATION_SCHEMA.split(", "))
        )
        lines = captures.select(
            F.expr("concat(key, ' ', page_id, ' ') AS key"),
            F.to_json(location).alias("location"),
        )
        shards = lines.repartitionByRange(
            min(math.ceil(num_shards), _MAX_SHARDS), "key"
        )

        def write_shard(batches: Batches) -> Iterator[pa.Table]:
            rows = chain.from_iterable(
                zip(*batch.to_pydict().values()) for batch in batches
            )
            entries = []
            with BlockWriter(self._blocks, ".cdxj.gz") as writer:
                while block := list(islice(rows, block_lines)):
                    text = "".join(f"{key}{location}\n" for key, location in block)
                    shard, offset, length = writer.append(text.encode())
                    entry = {"shard": shard, "offset": offset, "length": length}
                    entries.append(
                        entry | {"first_key": block[0][0], "last_key": block[-1][0]}
                    )
            yield pa.Table.from_pylist(entries)

        index_df = map_batches(
            shards.sortWithinPartitions("key"), write_shard, _DIRECTORY_SCHEMA
        )
        index_df.write.parquet(self._directory)

    def find(
        self, requests: DataFrame, prefix_fn: Callable[..., list[str]]
    ) -> DataFrame:
        """Return ``page_id`` and the ``LOCATION_SCHEMA`` columns of captures matching a key prefix.

        ``prefix_fn`` maps the column values of each request to its prefixes. Only the shard key
        ranges are broadcast; each shard's sparse index entries go to the task that searches it.
        """
        spark = requests.sparkSession
        index_df = spark.read.schema(_DIRECTORY_SCHEMA).parquet(self._directory)
        key_bounds = F.min("first_key").alias("first_key"), F.max("last_key").alias(
            "last_key"
        )
        shard_bounds = index_df.groupBy("shard").agg(*key_bounds).toArrow()
        shard_ranges = spark.sparkContext.broadcast(_KeyRanges(shard_bounds))

        def route_to_shards(batches: Batches) -> Iterator[pa.Table]:
            for batch in batches:
                prefixes = chain.from_iterable(
                    map(prefix_fn, *batch.to_pydict().values())
                )
                routed = [
                    {"shard": shard["shard"], "prefix": prefix}
                    for prefix in set(prefixes)
                    for shard in shard_ranges.value.holding(prefix)
                ]
                yield pa.Table.from_pylist(routed)

        routed = map_batches(
            requests, route_to_shards, "shard string, prefix string"
        ).distinct()
        lines = map_cogroups(
            index_df, routed, ["shard"], self._search_shard, "line string"
        )
        parts = F.split("line", " ", 3)
        parsed = lines.select(
            parts[1].cast("long").alias("page_id"),
            F.from_json(parts[2], LOCATION_SCHEMA).alias("at"),
        )
        return parsed.select("page_id", "at.*")

    def _search_shard(self, sparse_index: pa.Table, requests: pa.Table) -> pa.Table:
        block_ranges = _KeyRanges(sparse_index)
        matches = set()
        with closing(BlockReader(self._blocks)) as reader:

            @lru_cache(maxsize=2)
            def read_block_lines(shard: str, offset: int, length: int) -> list[str]:
                return reader.read(shard, offset, length).decode().splitlines()

            for prefix in sorted(requests["prefix"].to_pylist()):
                for block in block_ranges.holding(prefix):
                    lines = read_block_lines(
                        block["shard"], block["offset"], block["length"]
                    )
                    end = bisect_left(lines, prefix + _MAX_KEY_SENTINEL)
                    matches.update(lines[bisect_left(lines, prefix) : end])
        return pa.table({"line": sorted(matches)})


def url_prefixes(url: str, page_id: int | None = None) -> list[str]:
    """Return the key prefix for all captures of a URL, or for one if ``page_id`` is given."""
    return [f"{url_key(url)} " if page_id is None else f"{url_key(url)} {page_id} "]


def domain_prefixes(domain: str) -> list[str]:
    """Return the key prefixes that match a domain, its non-default ports and its subdomains."""
    return [
        _host_key(percent_encode_url(domain).lower()) + delimiter for delimiter in "):,"
    ]


class _KeyRanges:
    """Sorted, non-overlapping key ranges, each from ``first_key`` to ``last_key``."""

    def __init__(self, rows: pa.Table) -> None:
        self._rows = rows.sort_by("first_key").to_pylist()
        self._firsts = [row["first_key"] for row in self._rows]
        self._lasts = [row["last_key"] for row in self._rows]

    def holding(self, prefix: str) -> list[dict]:
        """Binary search for the ranges that may contain a key starting with ``prefix``."""
        end = bisect_left(self._firsts, prefix + _MAX_KEY_SENTINEL)
        return self._rows[bisect_left(self._lasts, prefix) : end]
