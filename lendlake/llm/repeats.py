"""Exact substring deduplication (Lee et al., 2022) using a distributed suffix sort.

Splitters sampled from the suffixes range-partition them into buckets of bounded size. Each bucket
is sorted with multikey quicksort, and adjacent records are compared byte by byte.

A splitter may fall between suffixes with a common prefix, which is unavoidable under skew, such as
when a third of the documents share a passage. Each bucket therefore emits the records that could
match across its boundaries, and these go through further rounds until they fit in a single bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from lendlake.llm.batches import (
    annotate,
    make_row_kernel,
    flatten_to_bytes,
    limit_arrow_batch_size,
    row_key,
    iter_slices,
    temp_column_name,
    sanitise_text,
)
from lendlake.llm.spans import SPANS_TYPE, merge_spans, replace_spans
from lendlake.llm.suffixes import SuffixRecords, hash_to_uniform
from lendlake.operators.joins import union_all
from lendlake.operators.numbering import with_row_number
from lendlake.session import freeing_shuffles
from lendlake.sources.scratch import materialize

BUCKET_ROWS = 65_536
SAMPLES_PER_BUCKET = 32

# Maximum buckets per shuffle. Their splitters, 400 bytes each, are sent to every task.
WAVE_BUCKETS = 100_000

ROUTING_BATCH_ROWS = 65_536

_COMPARISON_SCHEMA = "id long, digest long, start int, end int, records binary"

RecordSource = Callable[[Iterator[pa.RecordBatch], float], Iterator[np.ndarray]]


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    bucket_rows: int = BUCKET_ROWS,
    wave_buckets: int = WAVE_BUCKETS,
) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches are computed on the original input and never cross documents. Adds `n_bytes`,
    `n_removed`, `spans` (the merged UTF-8 byte ranges removed) and `kept`, which is binary because
    a span may split a multi-byte character.

    Null text is treated as empty, and text shorter than `length` is unchanged. Duplicate rows count
    as repeats, ids may be null, and output columns overwrite existing ones of the same name. A
    corpus that needs more than `wave_buckets` buckets of `bucket_rows` suffixes is sorted in waves,
    one key range at a time.
    """
    if length < 2:
        raise ValueError("A repeat must have at least two bytes.")
    key_col = temp_column_name()
    spans_col = temp_column_name()
    spans_df = materialize(
        _find_repeated_spans(docs, SuffixRecords(length), bucket_rows, wave_buckets)
        .groupBy("id", "digest")
        .agg(
            collect_set(col("start").cast("long") * 2**32 + col("end")).alias(spans_col)
        )
        .select(struct("id", "digest").alias(key_col), spans_col)
    )

    def remove_spans(text: bytes, packed_spans: list[int] | None) -> tuple:
        merged_spans = merge_spans(divmod(span, 2**32) for span in packed_spans or ())
        deduped_text = replace_spans(text, merged_spans, b"")
        return len(text), len(text) - len(deduped_text), merged_spans, deduped_text

    joined_df = docs.withColumn(key_col, row_key()).join(spans_df, key_col, "left")
    schema = f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    inputs = sanitise_text().cast("binary"), col(spans_col)
    return annotate(joined_df, make_row_kernel(remove_spans), schema, *inputs).drop(
        key_col, spans_col
    )


def _find_repeated_spans(
    docs: DataFrame, layout: SuffixRecords, bucket_rows: int, wave_buckets: int
) -> DataFrame:
    def read_text_records(
        batches: Iterator[pa.RecordBatch], fraction: float
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            row_keys = np.column_stack(
                [batch["id"].to_numpy(), batch["digest"].to_numpy()]
            )
            for chunk in iter_slices(batch["text"]):
                yield from layout.of_texts(
                    *flatten_to_bytes(batch["text"][chunk]), row_keys[chunk], fraction
                )

    def read_boundary_records(
        batches: Iterator[pa.RecordBatch], fraction: float
    ) -> Iterator[np.ndarray]:
        for records in _unpack_records(batches, layout):
            yield records[hash_to_uniform(records["row"], records["anchor"]) < fraction]

    keyed_df = limit_arrow_batch_size(docs).select(
        row_key().alias("key"), sanitise_text().alias("text")
    )
    source = keyed_df.select("key.*", "text")
    read = read_text_records
    result_dfs = []
    prev_n_buckets = None
    while True:
        wave_dfs, n_buckets = [], 0
        key_ranges = _plan_waves(
            _sample_range_bounds(source, read, bucket_rows), wave_buckets
        )
        for floor, splitters, ceiling in key_ranges:
            wave_dfs.append(
                _sort_buckets(source, read, layout, floor, splitters, ceiling)
            )
            n_buckets += len(splitters) + 1
        result_dfs += wave_dfs
        if n_buckets == 1:
            return union_all(result_dfs).filter("records IS NULL")
        if prev_n_buckets and n_buckets >= prev_n_buckets:
            bucket_rows *= 2
        source = union_all(wave_dfs).select("records").dropna()
        read = read_boundary_records
        prev_n_buckets = n_buckets


def _sample_range_bounds(
    source: DataFrame, read: RecordSource, bucket_rows: int
) -> Iterator[bytes]:
    """Return evenly spaced records from a sorted sample, in order, to use as splitters.

    The choice of splitters does not affect which repeats are found.
    """

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_records(
            read(batches, SAMPLES_PER_BUCKET / bucket_rows)
        ):
            yield pa.record_batch(
                {"record": pa.array([row.tobytes() for row in records], pa.binary())}
            )

    sample_df = materialize(source.mapInArrow(sample_records, "record binary"))
    numbered_df = with_row_number(sample_df, ["record"], "place")
    splitters_df = numbered_df.filter(col("place") % SAMPLES_PER_BUCKET == 0).orderBy(
        "place"
    )
    return (bytes(row.record) for row in splitters_df.toLocalIterator())


def _plan_waves(
    splitters: Iterator[bytes], wave_buckets: int
) -> Iterator[tuple[bytes | None, list[bytes], bytes | None]]:
    """Yield (lower bound, splitters, upper bound) per key range of up to `wave_buckets` buckets."""
    floor = None
    while len(wave_splitters := list(islice(splitters, wave_buckets))) == wave_buckets:
        yield floor, wave_splitters[:-1], wave_splitters[-1]
        floor = wave_splitters[-1]
    yield floor, wave_splitters, None


def _sort_buckets(
    source: DataFrame,
    read: RecordSource,
    layout: SuffixRecords,
    floor: bytes | None,
    splitters: list[bytes],
    ceiling: bytes | None,
) -> DataFrame:
    """Sort a key range, one bucket per task, and materialize its spans and boundary records."""
    key_dtype = f"S{layout.dtype.itemsize}"
    bounds = np.array([floor or b"", *splitters, ceiling or b"\xff"], key_dtype)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for records in _coalesce_records(read(batches, 1.0)):
            bucket_ids = np.searchsorted(bounds, records.view(key_dtype), "right") - 1
            order = np.argsort(bucket_ids, kind="stable")
            offsets = np.searchsorted(bucket_ids[order], np.arange(len(bounds)))
            nonempty = np.flatnonzero(np.diff(offsets))
            blobs = [
                compress(records[order[offsets[i] : offsets[i + 1]]].tobytes())
                for i in nonempty
            ]
            yield pa.record_batch(
                {
                    "bucket": nonempty.astype(np.int32),
                    "records": pa.array(blobs, pa.binary()),
                }
            )

    def find_bucket_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = np.concatenate(
            [np.empty(0, layout.dtype), *_unpack_records(batches, layout)]
        )
        if not len(records):
            return
        spans, boundary_records = layout.compare(records)
        columns = [
            *spans.T[:2],
            *spans.T[2:].astype(np.int32),
            pa.nulls(len(spans), pa.binary()),
        ]
        span_batch = pa.record_batch(
            columns, ["id", "digest", "start", "end", "records"]
        )
        yield span_batch
        boundary_row = {"records": zstandard.compress(boundary_records.tobytes())}
        yield pa.RecordBatch.from_pylist([boundary_row], span_batch.schema)

    bucketed_df = source.mapInArrow(assign_buckets, "bucket int, records binary")
    with freeing_shuffles(source.sparkSession):
        return materialize(
            bucketed_df.repartitionById(len(splitters) + 1, "bucket").mapInArrow(
                find_bucket_repeats, _COMPARISON_SCHEMA
            )
        )


def _unpack_records(
    batches: Iterable[pa.RecordBatch], layout: SuffixRecords
) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for blob in batch["records"]:
            yield np.frombuffer(decompress(blob.as_py()), layout.dtype)


def _coalesce_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record arrays so that each bucket's slice compresses well."""
    buffer, n_rows = [], 0
    for chunk in filter(len, chunks):
        buffer.append(chunk)
        n_rows += len(chunk)
        if n_rows >= ROUTING_BATCH_ROWS:
            yield np.concatenate(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)
