"""Exact substring deduplication using suffix ordering built from a prefix-free parse.

A *trigger* is a window of text whose minimum rolling hash is at one of its ends. This depends only
on the window, and every substring of the target length contains a trigger. Triggers split the
texts into overlapping *phrases*. A corpus suffix is a phrase suffix followed by a parse suffix.
Because phrase suffixes are prefix-free, it sorts by the rank of the phrase suffix in the
dictionary's suffix array, then by the rank of the parse suffix. Repeats are adjacent in that order.

The suffix array of the whole corpus is never materialised:

1. Parse suffixes are bucketed by trigger, with about one narrow row per 50 bytes. Suffixes in
   singleton buckets cannot match anything and are dropped.
2. Each distinct text with remaining suffixes is parsed again to get their phrase and continuation.
3. Each task processes whole buckets and builds the dictionary of their phrases. It sorts the parse
   suffixes as sequences of phrase ranks, up to the repeat length, ranks the dictionary's suffixes,
   and combines the two. Buckets too large for one task are split into individual positions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kilocast.llm.frames import (
    content_digest,
    materialise,
    union_all,
    encode_utf8,
    join_lookup,
)
from kilocast.llm.spans import (
    KeyedSpan,
    Span,
    between,
    extract_spans,
    merge_span_structs,
)
from kilocast.operators.skew import join_lookup_table, get_shuffle_partitions

# head is a phrase up to its closing trigger. tail is the parse suffix starting at that trigger,
# truncated to the repeat length. cuts holds the start offsets of the later phrases in tail.
_SUFFIX_SCHEMA = "struct<head: binary, tail: binary, cuts: array<int>>"
_SUFFIX_PARTS = ("head", "tail")
_HASHED_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Parse:
    """Prefix-free parser for finding repeated substrings of ``length`` bytes."""

    length: int

    @property
    def gap(self) -> int:
        """Maximum trigger spacing: any ``length`` bytes contain one starting in the first ``gap``."""
        return (self.length - _HASHED_BYTES + 1) // 2

    @property
    def trigger_bytes(self) -> int:
        """The length of a trigger in bytes."""
        return self.gap + _HASHED_BYTES

    def triggers(self, text: bytes) -> list[int]:
        """Return trigger start offsets, or an empty list if the text is too short for a repeat."""
        if len(text) < self.length:
            return []
        ngrams = np.ndarray(len(text) - _HASHED_BYTES + 1, "<u8", text, strides=1)
        window_min = hashes = (ngrams * _HASH_MULTIPLIER >> 32).astype(np.uint32)
        width = 1
        while step := min(width, self.gap + 1 - width):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        is_trigger = np.minimum(hashes[: -self.gap], hashes[self.gap :]) == window_min
        return np.flatnonzero(is_trigger).tolist()

    def buckets(self, text: bytes) -> Iterator[KeyedSpan]:
        """Yield each trigger's hash and the span of positions for which it is the next trigger."""
        trigger_size = self.trigger_bytes
        last_start = len(text) - self.length
        for previous_offset, offset in pairwise([-1, *self.triggers(text)]):
            if previous_offset < last_start:
                yield xxh3_64_intdigest(
                    text[offset : offset + trigger_size]
                ) >> 1, previous_offset + 1, offset + 1

    def suffixes(
        self, text: bytes, shared: list[dict[str, int]]
    ) -> Iterator[KeyedSpan]:
        """Yield a span with a ``_SUFFIX_SCHEMA`` key for each trigger in the ``shared`` spans."""
        triggers = [-1, *self.triggers(text)]
        lookahead = self.length - self.trigger_bytes
        for span_start, span_end in merge_span_structs(shared):
            for i in range(
                bisect_left(triggers, span_start), bisect_left(triggers, span_end)
            ):
                start, offset = triggers[i - 1] + 1, triggers[i]
                end = min(offset + self.length, len(text))
                if end - start >= self.length:
                    tail_triggers = triggers[
                        i + 1 : bisect_right(triggers, offset + lookahead, i)
                    ]
                    phrase_offsets = tuple(
                        [trigger - offset for trigger in tail_triggers]
                    )
                    yield (
                        text[start:offset],
                        text[offset:end],
                        phrase_offsets,
                    ), start, end

    def repeats(self, suffixes: pa.Table) -> pa.Table:
        """Return the repeated byte span around each trigger. Requires complete buckets as input."""
        dictionary, parses = self._parsed(suffixes)
        parse_order = sorted(range(len(parses)), key=lambda row: parses[row][1:])
        suffixes = suffixes.take(parse_order)
        head_ranks, phrase_indices = np.unique(
            [parses[row][0] for row in parse_order], return_inverse=True
        )
        head_length, tail_length = (
            pc.binary_length(suffixes[c]).to_numpy() for c in _SUFFIX_PARTS
        )
        lcp_lengths = _common_prefix_lengths(suffixes["tail"].to_pylist(), tail_length)

        min_lookback = np.full(len(lcp_lengths), self.gap)
        max_lookback = np.full(len(lcp_lengths), -1)
        for lookback, rank in enumerate(
            self._suffix_ranks([dictionary[i] for i in head_ranks])
        ):
            # Select the corpus suffixes starting ``lookback`` bytes before a trigger. The rows are
            # in parse order, so a stable sort by phrase suffix rank gives corpus suffix order.
            rows = np.flatnonzero(
                (head_length >= lookback) & (lookback + tail_length >= self.length)
            )
            order = rows[np.argsort(rank[phrase_indices[rows]], kind="stable")]
            tail_groups = np.cumsum(lcp_lengths < self.length - lookback)
            matches_next = (np.diff(rank[phrase_indices[order]]) == 0) & (
                np.diff(tail_groups[order]) == 0
            )
            repeated = np.concatenate(
                [order[:-1][matches_next], order[1:][matches_next]]
            )
            min_lookback[repeated], max_lookback[repeated] = (
                np.minimum(min_lookback[repeated], lookback),
                lookback,
            )

        trigger_offsets = suffixes["start"].to_numpy() + head_length
        spans = {
            "start": trigger_offsets - max_lookback,
            "end": trigger_offsets - min_lookback + self.length,
        }
        columns = {name: values.astype(np.int32) for name, values in spans.items()}
        return pa.table({"digest": suffixes["digest"], **columns}).filter(
            max_lookback >= 0
        )

    def _parsed(self, suffixes: pa.Table) -> tuple[list[bytes], list[list[int]]]:
        """Return the sorted phrase dictionary and each row's phrases encoded as dictionary ranks."""
        trigger_size = self.trigger_bytes
        unique_phrases = {}
        parses = []
        for head, tail, phrase_offsets in zip(
            *(suffixes[name].to_pylist() for name in (*_SUFFIX_PARTS, "cuts"))
        ):
            tail_phrases = [
                tail[start : end + trigger_size]
                for start, end in pairwise([0, *phrase_offsets, len(tail)])
            ]
            parses.append(
                [
                    unique_phrases.setdefault(p, p)
                    for p in (head + tail[:trigger_size], *tail_phrases)
                ]
            )
        dictionary = sorted(unique_phrases)
        rank = {phrase: i for i, phrase in enumerate(dictionary)}
        return dictionary, [[rank[phrase] for phrase in parse] for parse in parses]

    def _suffix_ranks(self, phrases: list[bytes]) -> Iterator[np.ndarray]:
        """Yield phrase suffix ranks, starting with the closing trigger and adding a byte each step.

        Each ranking is induced from the previous one, so every distinct phrase is read only once.
        """
        trigger_size = self.trigger_bytes
        _, rank = np.unique(
            [phrase[-trigger_size:] for phrase in phrases], return_inverse=True
        )
        yield rank
        for byte_column in _to_byte_matrix(
            [phrase[:-trigger_size][::-1] for phrase in phrases]
        ).T[:-1]:
            _, rank = np.unique(
                byte_column.astype(np.int64) << 32 | rank, return_inverse=True
            )
            yield rank


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    task_rows: int = 30_000,
) -> DataFrame:
    """Add each text's ``removed`` UTF-8 byte spans (``start``, ``end``) and its ``kept`` bytes.

    A byte is removed if it is part of a ``length``-byte substring that also occurs at another
    position in any row, overlapping or not. Every occurrence is removed, and a span boundary may
    split a multi-byte character. Each task sorts about ``task_rows`` parse suffixes at a time.

    A null text is treated as empty, and texts shorter than ``length`` are unchanged. Duplicate rows
    count as repeats. Ids are used only for salting and may be null or duplicated. Empty input
    returns an empty result.
    """
    parser = Parse(length)
    if parser.gap < 1:
        raise ValueError(f"length must be above {_HASHED_BYTES}")
    doc_id = F.col(id_column)
    text = encode_utf8(text_column)
    eligible_df = docs.filter(F.length(text) >= length)
    candidates_df = _find_candidate_texts(
        eligible_df.select(doc_id.alias("id"), text.alias("text")), parser
    )
    exact_duplicates_df = candidates_df.filter("count > 1").select(
        "digest", F.lit(0).alias("start"), F.length("text").alias("end")
    )
    spans_df = union_all(
        [exact_duplicates_df, *_find_repeats(candidates_df, parser, task_rows)]
    )
    span_list = F.collect_list(F.struct("start", "end")).alias("spans")
    removals_df = materialise(spans_df.groupBy("digest").agg(span_list))

    @F.arrow_udf("removed array<struct<start: int, end: int>>, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        merged_spans = [merge_span_structs(row_spans.as_py()) for row_spans in spans]
        cleaned_texts = pa.array(
            map(_remove_spans, texts.to_pylist(), merged_spans), pa.binary()
        )
        span_list_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        return pa.StructArray.from_arrays(
            [pa.array(merged_spans, span_list_type), cleaned_texts], ["removed", "kept"]
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        # Only send texts with spans to remove to the Python worker.
        has_repeats = match.isNotNull()
        result = remove_spans_udf(
            F.when(has_repeats, text).otherwise(F.lit(b"")), match["spans"]
        )
        return {
            "removed": result["removed"],
            "kept": F.when(has_repeats, result["kept"]).otherwise(text),
        }

    return join_lookup(
        docs,
        removals_df,
        {"digest": content_digest(text)},
        build_output_columns,
        salt_by=doc_id,
    )


def _find_candidate_texts(texts_df: DataFrame, parser: Parse) -> DataFrame:
    """Return each distinct text with a repeated trigger, its ``count`` and its candidate spans.

    Collisions in these short hashes only cause false positives, which the exact comparison rejects.
    """
    hashed_df = texts_df.select(F.xxhash64("text").alias("hash"), "text")
    triggers_df = extract_spans(hashed_df, ["hash"], parser.buckets, "long", listed=2)
    is_known_duplicate = F.col("key").isNull()
    bucket_window = Window.partitionBy(F.coalesce("key", F.xxhash64("hash", "start")))
    shared_spans_df = materialise(
        triggers_df.withColumn("size", F.count("*").over(bucket_window))
        .filter(is_known_duplicate | (F.col("size") > 1))
        .groupBy("hash")
        .agg(F.collect_set(F.struct("start", "end")).alias("shared"))
    )
    joined_df = join_lookup(
        texts_df,
        shared_spans_df,
        {"hash": F.xxhash64("text")},
        lambda match: {"shared": match["shared"]},
        salt_by=F.col("id"),
    )
    candidates_df = (
        joined_df.filter(F.col("shared").isNotNull()).groupBy("text", "shared").count()
    )
    return materialise(candidates_df.withColumn("digest", content_digest("text")))


def _find_repeats(
    candidates_df: DataFrame, parser: Parse, task_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``digest``, ``start`` and ``end`` covering all repeats between texts."""
    input_df = candidates_df.select("digest", "text", "shared")
    spans_df = extract_spans(
        input_df, ["digest"], parser.suffixes, _SUFFIX_SCHEMA, listed=2
    )
    bucket = F.xxhash64(F.substring("key.tail", 1, parser.trigger_bytes)).alias(
        "bucket"
    )
    spans_df = materialise(spans_df.select("digest", "start", "end", "key.*", bucket))
    yield spans_df.filter(F.col("tail").isNull()).select("digest", "start", "end")

    suffixes_df = spans_df.filter(F.col("tail").isNotNull())
    bucket_sizes_df = suffixes_df.groupBy("bucket").agg(F.count("*").alias("row_count"))
    oversized_df = materialise(bucket_sizes_df.filter(F.col("row_count") > task_rows))
    if num_oversized := oversized_df.count():
        joined_df = join_lookup_table(
            suffixes_df,
            oversized_df,
            ["bucket"],
            "left",
            num_oversized,
            key_counts=oversized_df,
        )
        yield _find_repeats_by_position(
            joined_df.filter("row_count IS NOT NULL"), parser.length
        )
        suffixes_df = joined_df.filter("row_count IS NULL")

    num_partitions = get_shuffle_partitions(candidates_df.sparkSession)
    num_groups = num_partitions * max(
        ceil(spans_df.count() / task_rows / num_partitions), 1
    )
    group_id = F.pmod("bucket", F.lit(num_groups)).cast("int")
    yield (
        suffixes_df.select(
            "digest", "start", *_SUFFIX_PARTS, "cuts", group_id.alias("part")
        )
        .repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(
            lambda group: parser.repeats(group), "digest binary, start int, end int"
        )
    )


def _find_repeats_by_position(suffixes_df: DataFrame, length: int) -> DataFrame:
    """Compute ``Parse.repeats`` for buckets of any size by counting each substring in Spark."""
    context = F.concat(*_SUFFIX_PARTS)
    offsets = F.explode(F.sequence(F.lit(0), F.length("around") - length))
    substrings_df = materialise(
        suffixes_df.groupBy(context.alias("around"))
        .count()
        .withColumns({"context": content_digest("around"), "offset": offsets})
        .withColumn(
            "string", content_digest(F.substring("around", F.col("offset") + 1, length))
        )
        .drop("around")
    )
    duplicate_counts_df = (
        substrings_df.groupBy("string")
        .agg(F.sum("count").alias("total"))
        .filter("total > 1")
    )
    repeated_df = join_lookup(
        substrings_df,
        duplicate_counts_df,
        {"string": F.col("string")},
        lambda match: {"repeated": match.isNotNull()},
        salt_by=F.col("context"),
    ).filter("repeated")
    offset_bounds_df = repeated_df.groupBy("context").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high")
    )
    start = F.col("start")
    spans_df = join_lookup(
        suffixes_df,
        offset_bounds_df,
        {"context": content_digest(context)},
        lambda match: {
            "start": start + match["low"],
            "end": start + match["high"] + length,
        },
        salt_by=F.col("digest"),
    )
    return spans_df.filter(start.isNotNull()).select("digest", "start", "end")


def _to_byte_matrix(strings: list[bytes]) -> np.ndarray:
    """Return a byte matrix with one row per string, each padded with at least one zero."""
    width = max(map(len, strings)) + 1
    return np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)


def _common_prefix_lengths(strings: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each string and its predecessor."""
    byte_matrix = _to_byte_matrix(strings)
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    min_lengths = np.minimum(lengths[1:], lengths[:-1])
    return np.concatenate([[0], np.minimum(mismatches.argmax(axis=1), min_lengths)])


def _remove_spans(text: bytes, runs: list[Span]) -> bytes:
    return b"".join(text[start:end] for start, end in between(runs, len(text)))
