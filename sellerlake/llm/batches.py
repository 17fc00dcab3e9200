"""Helpers for processing Arrow record batches in Spark tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_CHUNK = 512

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, since each batch is copied several times off-heap.

    Spark only reads the batch size limit at execution time, so it is left set on the session.
    A user-configured limit takes precedence.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes and yields tuples.

    Rows are transferred as Arrow batches, and only a few hundred are materialized as Python objects
    at a time. This suits functions that are already vectorized over the words of each document.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for rows in itertools.batched(func(_iter_tuples(batches)), _ROWS_PER_CHUNK):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return map_batches(df, process_partition, schema)


def iter_prepared_pairs(
    rows: Iterable[tuple], preprocess: Callable[[bytes], object]
) -> Iterator[tuple]:
    """Yield each pair's columns and its two preprocessed texts from ``corpus.colocate_pair_texts`` output.

    Each pair is yielded once, even if a document has duplicate rows.
    """
    source = None
    for (source_id, doc_id), group in itertools.groupby(rows, key=lambda row: row[:2]):
        *pair, text = next(group)
        if doc_id == source_id:
            source = preprocess(text)
        else:
            yield *pair, source, preprocess(text)


def split_by_text_size(batches: Batches, max_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to 0."""
    return np.diff(
        np.cumulative_sum(values, dtype=np.int64, include_initial=True)[offsets]
    )


def _iter_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_CHUNK).columns
                )
            )
