"""Deduplicate passages using a sliding window of sentences.

Each window is hashed, and equal hashes are grouped in a single shuffle of narrow rows. All but the
first occurrence are joined back to their documents, and the sentences they cover are removed. Each
task deduplicates its own input first, so boilerplate does not create hot keys.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kilocast.llm.frames import (
    document_key,
    alias_columns,
    null_to_empty,
    materialise,
    join_lookup,
)
from kilocast.llm.spans import (
    KeyedSpan,
    Span,
    between,
    extract_spans,
    merge_span_structs,
)

# A sentence ends at closing punctuation and its trailing whitespace, or at a line break.
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[。！？\n]\s*""")

# Scripts without spaces between words. In Han, kana, Bopomofo and Yi a character is a syllable.
_SYLLABIC_CHARS = (
    "\u3005-\u3007\u3040-\u312f\u31a0-\u31ff\u3400-\ua48f\uf900-\ufaff\uff66-\uff9f"
    "\U00020000-\U0003ffff"
)
# In Thai, Lao, Tibetan, Burmese, Khmer, the Tai scripts, Balinese and Javanese it is a letter.
_UNSPACED_LETTERS = (
    "\u0e00-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\ua980-\ua9ff"
)
_UNSPACED = re.compile(f"[{_SYLLABIC_CHARS}{_UNSPACED_LETTERS}]")
_WORD = re.compile(
    rf"(?:[{_SYLLABIC_CHARS}]|[{_UNSPACED_LETTERS}]{{1,4}})[^\w\s]*|[^\s{_SYLLABIC_CHARS}{_UNSPACED_LETTERS}]+"
)


@dataclass(frozen=True)
class PassageRule:
    """Minimum length at which a run of sentences is unlikely to repeat by chance.

    A passage needs at least ``sentences`` sentences and ``words`` words in total. Fewer sentences
    qualify if they contain at least ``words_alone`` words.

    Scripts without spaces are measured in characters: one Chinese or Japanese character counts as
    a word, as do four letters of a script such as Thai.
    """

    sentences: int = 3
    words: int = 20
    words_alone: int = 30

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.words_alone) < 1:
            raise ValueError("A passage needs at least one sentence and one word")

    def shortest_runs(self, word_counts: list[int]) -> list[Span]:
        """Return the shortest passages starting and ending at each sentence; these cover any longer one."""
        word_offsets = [0, *accumulate(word_counts)]
        runs = set()
        for i, offset in enumerate(word_offsets):
            end = max(
                i + self.sentences, bisect_left(word_offsets, offset + self.words)
            )
            runs.add(
                (i, min(end, bisect_left(word_offsets, offset + self.words_alone)))
            )
            start = min(
                i - self.sentences, bisect_right(word_offsets, offset - self.words) - 1
            )
            runs.add(
                (
                    max(
                        start, bisect_right(word_offsets, offset - self.words_alone) - 1
                    ),
                    i,
                )
            )
        return sorted(run for run in runs if run[0] >= 0 and run[1] < len(word_offsets))


def remove_repeated_sentences(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages from each text, and count the removed sentences in ``n_removed``.

    Passages are compared ignoring case and spacing. The earliest occurrence in the document with
    the smallest id is kept. The rest of each text is unchanged.

    Null and empty texts are unchanged, and a text may become empty. Null ids sort last, and ties
    between texts with the same id are broken by hash. Duplicate rows count as one document and get
    the same result. Empty input returns an empty result.
    """
    keys = document_key(id_column, text_column)
    valid_text = F.make_valid_utf8(null_to_empty(text_column))
    passages = extract_spans(
        docs.select(*alias_columns(keys), valid_text.alias("text")),
        [*keys],
        lambda text: _hash_passages(text, rule),
        "binary",
        listed=1,
        once_per_owner=True,
    )
    is_local_duplicate = F.col("key").isNull()
    passage_window = Window.partitionBy(
        "key", F.when(is_local_duplicate, F.xxhash64(*keys))
    )
    rank = F.rank().over(
        passage_window.orderBy(F.asc_nulls_last("id"), "version", "start")
    )
    duplicate_spans = materialise(
        passages.withColumn("place", rank)
        .filter(is_local_duplicate | (F.col("place") > 1))
        .groupBy(*keys)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )

    @F.arrow_udf("text string, n_removed long")
    def remove_sentences_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _remove_sentences(text.as_py(), merge_span_structs(s.as_py()))
            for text, s in zip(texts, spans)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_removed": pa.int64()})
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        # Only send texts that contain duplicates to the Python worker.
        has_duplicates = match.isNotNull()
        deduplicated = remove_sentences_udf(
            F.when(has_duplicates, valid_text).otherwise(""), match["spans"]
        )
        text = F.when(has_duplicates, deduplicated["text"]).otherwise(
            F.col(text_column)
        )
        return {text_column: text, "n_removed": deduplicated["n_removed"]}

    return join_lookup(docs, duplicate_spans, keys, build_output_columns)


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping whitespace so that they concatenate to the original."""
    content_start = len(text) - len(text.lstrip())
    ends = [match.end() for match in _SENTENCE_END.finditer(text, content_start)]
    return [
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


def _hash_passages(text: str, rule: PassageRule) -> Iterator[KeyedSpan]:
    sentences = [sentence.casefold().split() for sentence in split_sentences(text)]
    normalised = [" ".join(words).encode() for words in sentences]
    if _UNSPACED.search(text):
        sentences = [_WORD.findall(" ".join(words)) for words in sentences]
    for start, end in rule.shortest_runs([len(words) for words in sentences]):
        yield xxh3_128_digest(b"\n".join(normalised[start:end])), start, end


def _remove_sentences(text: str, spans: list[Span]) -> tuple[str, int]:
    sentences = split_sentences(text)
    remaining = [
        s for start, end in between(spans, len(sentences)) for s in sentences[start:end]
    ]
    return "".join(remaining), len(sentences) - len(remaining)
