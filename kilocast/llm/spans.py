"""Text span extraction with map-side duplicate detection before any shuffle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilocast.llm.batches import iter_chunk_slices, release_memory

Span = tuple[int, int]
KeyedSpan = tuple[Hashable, int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def merge_span_structs(spans: Sequence[dict[str, int]] | None) -> list[Span]:
    """Apply ``merge_spans`` to one value of an ``array<struct<start, end>>`` column."""
    return merge_spans((span["start"], span["end"]) for span in spans or ())


def between(spans: Sequence[Span], length: int) -> Iterator[Span]:
    """Return the gaps in ``0..length`` not covered by the sorted, non-overlapping ``spans``."""
    return zip(
        [0, *(end for _, end in spans)], [*(start for start, _ in spans), length]
    )


def extract_spans(
    df: DataFrame,
    owner_columns: Sequence[str],
    find_spans: Callable[..., Iterable[KeyedSpan]],
    key_type: str,
    *,
    listed: int,
    once_per_owner: bool = False,
) -> DataFrame:
    """Return ``owner_columns``, ``key``, ``start`` and ``end`` for each span from ``find_spans``.

    ``find_spans`` receives a row's other columns as keyword arguments, including a non-null
    ``text``. Within each input chunk, sorted by the owner columns, a key is emitted at most
    ``listed`` times. Its later spans are known duplicates, so they are merged and emitted with a
    null key. This avoids hot keys in the result, however often a key occurs in the input.
    """
    schema = StructType(
        df.select(*owner_columns).schema.fields
        + StructType.fromDDL(f"key {key_type}, start int, end int").fields
    )
    arrow_schema = to_arrow_schema(schema)

    def extract_chunk_spans(chunk: pa.RecordBatch) -> Iterator[tuple]:
        owners = zip(*(chunk[name].to_pylist() for name in owner_columns))
        key_counts: dict[Hashable, int] = {}
        previous_owner = None
        for row_index, (owner, inputs) in enumerate(
            zip(owners, chunk.drop_columns(owner_columns).to_pylist())
        ):
            if once_per_owner and owner == previous_owner:
                continue
            previous_owner, duplicate_spans = owner, []
            for key, start, end in find_spans(**inputs):
                occurrences = key_counts[key] = key_counts.get(key, 0) + 1
                if occurrences <= listed:
                    yield row_index, key, start, end
                else:
                    duplicate_spans.append((start, end))
            yield from (
                (row_index, None, *span) for span in merge_spans(duplicate_spans)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                if spans := list(extract_chunk_spans(batch[chunk_slice])):
                    row_indices, *span_arrays = (
                        [span[field] for span in spans] for field in range(4)
                    )
                    owner_arrays = (
                        batch[chunk_slice]
                        .select(owner_columns)
                        .take(row_indices)
                        .columns
                    )
                    yield pa.record_batch(
                        [*owner_arrays, *span_arrays], schema=arrow_schema
                    )
        release_memory()

    # Sorting also ensures that a retried task marks the same spans as duplicates.
    return df.sortWithinPartitions(*map(F.asc_nulls_last, owner_columns)).mapInArrow(
        process_partition, schema
    )
