"""Pack many small records into one row of parallel arrays per bucket to cut shuffle overhead.

Spark then shuffles, sorts and converts thousands of rows instead of millions of records.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    find_runs,
    combine_chunks,
)

_PACK_BUFFER_BYTES = 8 << 20


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash-partition integer keys into ``num_buckets`` buckets."""
    return (mix64(keys) % np.uint64(num_buckets)).astype(np.int64)


def packed_schema(record_ddl: str) -> StructType:
    """Return the packed schema: ``bucket`` plus an array for each column in ``record_ddl``."""
    fields = [
        StructField(f.name, ArrayType(f.dataType))
        for f in StructType.fromDDL(record_ddl)
    ]
    return StructType([StructField("bucket", LongType()), *fields])


def pack(records: pa.Table) -> pa.Table:
    """Group records into one row per ``bucket``, collecting each other column into a list."""
    records = records.sort_by("bucket")
    buckets = records["bucket"].to_numpy()
    bucket_starts, sizes = find_runs(run_start_mask(buckets))
    columns = [name for name in records.column_names if name != "bucket"]
    arrays = {
        name: to_list_array(combine_chunks(records[name]), lengths_to_offsets(sizes))
        for name in columns
    }
    return pa.table({"bucket": buckets[bucket_starts], **arrays})


def pack_stream(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Buffer and pack a stream of tables, flushing at ``_PACK_BUFFER_BYTES``."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _PACK_BUFFER_BYTES:
            yield pack(pa.concat_tables(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pack(pa.concat_tables(buffer))


def unpack(packed: pa.Table) -> pa.Table:
    """Flatten packed rows back into records, dropping the ``bucket`` column."""
    columns = [name for name in packed.column_names if name != "bucket"]
    return pa.table({name: combine_chunks(packed[name]).flatten() for name in columns})
