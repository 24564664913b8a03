"""Trie-based byte-pair encoding (BPE) and decoding.

Removing the last token from an encoding gives the encoding of the remaining prefix, so only the
last token of each prefix needs to be tracked. It is the unique token ending at that position that
no merge would combine with the preceding token. A depth-first traversal of the trie of distinct
words tracks these tokens along the current path, so each shared prefix is processed only once.

Texts are never shuffled. Each task processes about 32 MB of text at a time, using Arrow to
deduplicate the whitespace-delimited substrings ("runs"). It then encodes the distinct words in
those runs and maps the token ids back to the original texts.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kilocast.llm.batches import iter_chunk_slices, release_memory
from kilocast.llm.frames import null_to_empty
from kilocast.storage import files

_MAX_BATCH_BYTES = 32 << 20
_RUNS_PER_TRIE = 30_000

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}
# Added to the code point of a word's last symbol to create a distinct end-of-word symbol.
_WORD_END_OFFSET = 0x400

_NORMALISER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin and Cyrillic without combining marks normalise identically in all Unicode versions.
_NORMALISATION_SAFE = re.compile(r"[!-~¡-ɏЀ-ҁ]*")


@dataclass(frozen=True, repr=False)
class BpeTokenizer:
    """A lowercasing byte-level BPE tokenizer with end-of-word suffixes, for Spark columns.

    Each text is encoded independently, without truncation, padding or added special tokens, so
    other columns, ties and duplicate rows do not affect the result. Null or blank text produces no
    ids. Special token strings map to their token ids, and invalid UTF-8 is replaced with U+FFFD.
    """

    merges: MergeIndex
    tokens: pa.Array
    special: Mapping[str, int]
    text_steps: dict

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BpeTokenizer:
        """Load a ``tokenizer.json`` from any file system accessible to Spark."""
        config = files.read_document(spark, path)
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        texts = {
            token_id: text
            for text, token_id in (config["model"]["vocab"] | special).items()
        }
        tokens = pa.array(
            [texts.get(token_id) for token_id in range(max(texts) + 1)], pa.string()
        )
        preprocessing_config = {
            "normalizer": config["normalizer"],
            "pre_tokenizer": config["pre_tokenizer"]["pretokenizers"][0],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return cls(MergeIndex(config["model"]), tokens, special, preprocessing_config)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encode(batches)

        return bpe_encode(F.make_valid_utf8(null_to_empty(text)))

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens, skipping null and unknown ids."""

        @F.arrow_udf("string")
        def bpe_decode(batch: pa.Array) -> pa.Array:
            return self._decode(batch)

        return bpe_decode(F.coalesce(ids, F.array()))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""

        @F.arrow_udf("ids array<int>, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encode(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], ["ids", "decoded"]
                )

        return bpe_round_trip(F.make_valid_utf8(null_to_empty(text)))

    def _encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for encoded in map(self._encode_pieces, _dictionary_encode_runs(batches)):
            yield from encoded
        release_memory()

    def _encode_pieces(self, chunks: list[pa.ListArray]) -> Iterator[pa.ListArray]:
        runs = (
            pa.chunked_array([chunk.values for chunk in chunks])
            .unify_dictionaries()
            .chunks
        )
        distinct_runs = runs[0].dictionary
        split = self._splitter()
        # Sort so that runs with a common prefix share a trie, which keeps each trie small.
        order = pc.sort_indices(pc.utf8_lower(distinct_runs)).to_numpy()
        release_memory()
        batches = np.split(order, range(_RUNS_PER_TRIE, len(order), _RUNS_PER_TRIE))
        ids = pa.concat_arrays(
            [self._encode_runs(distinct_runs.take(idx), split) for idx in batches]
        )
        ids = ids.take(np.argsort(order))
        for chunk, chunk_runs in zip(chunks, runs):
            yield _concat_lists(ids.take(chunk_runs.indices), chunk.offsets)

    def _encode_runs(
        self, runs: pa.Array, split: Callable[[str], list[str]]
    ) -> pa.ListArray:
        # The pre-tokenizer pattern always splits special token strings, so no word can equal one.
        word_index = {text: index for index, text in enumerate(self.special)}
        indices, offsets = array("i"), array("i", [0])
        for run in runs.to_numpy(zero_copy_only=False):
            indices.extend(
                [word_index.setdefault(word, len(word_index)) for word in split(run)]
            )
            offsets.append(len(indices))
        words = [
            word_to_symbols(word) for word in word_index if word not in self.special
        ]
        special_ids = pa.array(
            [[token] for token in self.special.values()], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays([special_ids, self.merges.encode(words)])
        return _concat_lists(ids.take(np.array(indices)), np.array(offsets))

    def _splitter(self) -> Callable[[str], list[str]]:
        """Build a function that normalises a run and splits it into words.

        It falls back to the ``tokenizers`` library when the Unicode version could matter.
        """
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(self.text_steps))
        normalise = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        word_pattern = regex.compile(
            self.text_steps["pre_tokenizer"]["pattern"]["Regex"]
        )
        longest_first = map(re.escape, sorted(self.special, key=len, reverse=True))
        special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        def split(run: str) -> list[str]:
            if _NORMALISATION_SAFE.fullmatch(run) and not special_pattern.search(run):
                return word_pattern.findall(run.lower())
            words = []
            for part in special_pattern.split(run):
                words += (
                    [part]
                    if part in self.special
                    else [w for w, _ in pre_tokenize(normalise(part))]
                )
            return words

        return split

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat = ids.flatten().fill_null(-1).to_numpy()
        texts = self.tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self.tokens)))
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if texts.null_count:
            null_indices = np.flatnonzero(
                texts.is_null().to_numpy(zero_copy_only=False)
            )
            offsets = offsets - np.searchsorted(null_indices, offsets)
            texts = texts.drop_null()
        return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), " ")


class MergeIndex:
    """An index of the BPE vocabulary and merges for finding the last token of a prefix."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._rank_of_pair = {
            (vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        self._made = {
            vocab[a + b]: (rank, vocab[a], vocab[b])
            for rank, (a, b) in enumerate(pairs)
        }
        if len(self._made) < len(pairs):
            raise ValueError("Each token must come from one merge only")

        # A token can only appear in an encoding if its own text encodes to that token.
        reachable = set(vocab.values()) - set(self._made)
        for token, (rank, left, right) in self._made.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token)
        self._ids = {
            (
                _mark_word_end(text.removesuffix(suffix))
                if text.endswith(suffix)
                else text
            ): token
            for text, token in vocab.items()
            if token in reachable
        }
        self._beginnings = {
            text[:length] for text in self._ids for length in range(len(text) + 1)
        }

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        """Return each word's token ids. Words must be distinct outputs of ``word_to_symbols``."""
        order = sorted(range(len(words)), key=words.__getitem__)
        ids, offsets = array("i"), array("i", [0])
        for tokens in self._walk(words[index] for index in order):
            ids.extend(tokens)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.array(offsets), np.array(ids)).take(
            np.argsort(order)
        )

    def _walk(self, words: Iterable[str]) -> Iterator[list[int]]:
        advance = cache(self._advance)
        is_valid_pair = cache(self._stay_apart)
        # One entry per prefix on the current path: (longest suffix that is a token prefix,
        # last token, start offset of that token).
        path = [("", -1, 0)]
        for depth, symbols, is_word_end in _iter_trie_edges(_build_trie(words)):
            del path[depth + 1 :]
            suffix = path[-1][0]
            for symbol in symbols:
                suffix, candidates = advance(suffix + symbol)
                for token, length in candidates:
                    start = len(path) - length
                    if not start or is_valid_pair(path[start][1], token):
                        path.append((suffix, token, start))
                        break
                else:
                    raise ValueError(
                        f"The vocabulary cannot encode the symbol {symbol!r}"
                    )
            if is_word_end:
                tokens, start = [], len(path) - 1
                while start:
                    _, token, start = path[start]
                    tokens.append(token)
                yield tokens[::-1]

    def _advance(self, suffix: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Return the longest suffix that is a token prefix, along with the candidate last tokens.

        Candidates are ``(id, length)`` pairs, one for each suffix that is a complete token.
        """
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        suffixes = (suffix[start:] for start in range(len(suffix)))
        return suffix, tuple(
            (self._ids[text], len(text)) for text in suffixes if text in self._ids
        )

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return whether two tokens can be adjacent in a valid encoding.

        Undo their merges in reverse rank order to check that no merge across the token boundary
        would have applied first. For equal ranks, the leftmost merge takes priority.
        """
        while self._rank_of_pair.get((left, right), inf) >= rank_limit:
            left_merge = self._made.get(left)
            right_merge = self._made.get(right)
            if left_merge and (not right_merge or left_merge[0] > right_merge[0]):
                rank_limit, left = left_merge[0], left_merge[2]
            elif right_merge:
                rank_limit = right_merge[0] + 1
                right = right_merge[1]
            else:
                return True
        return False


def word_to_symbols(word: str) -> str:
    """Convert a word to byte-level symbols, marking the last so no word is a prefix of another."""
    return _mark_word_end(word.encode().decode("latin-1").translate(_BYTE_SYMBOLS))


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_OFFSET)


def _build_trie(words: Iterable[str]) -> dict:
    """Build a trie of nested dicts keyed by symbol, storing single-word branches as the word."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (child := node.setdefault(word[depth], word)) is not word:
            if isinstance(child, str):
                child = node[word[depth]] = {child[depth + 1]: child}
            node, depth = child, depth + 1
    return root


def _iter_trie_edges(trie: dict) -> Iterator[tuple[int, str, bool]]:
    """Yield ``(depth, symbols, is_word_end)`` for each edge, depth-first in insertion order."""
    stack = [iter(trie.items())]
    while stack:
        depth = len(stack) - 1
        for symbol, child in stack[-1]:
            if isinstance(child, dict):
                yield depth, symbol, False
                stack.append(iter(child.items()))
                break
            yield depth, child[depth:], True
        else:
            stack.pop()


def _dictionary_encode_runs(
    batches: Iterator[pa.Array],
) -> Iterator[list[pa.ListArray]]:
    """Split texts on whitespace, dictionary-encode the runs and yield the chunks in groups."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch):
            runs = pc.ascii_split_whitespace(batch[chunk_slice])
            chunks.append(
                pa.ListArray.from_arrays(runs.offsets, runs.values.dictionary_encode())
            )
            if (
                buffered_bytes := buffered_bytes + batch[chunk_slice].nbytes
            ) >= _MAX_BATCH_BYTES:
                yield chunks
                chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _is_supported(config: dict) -> bool:
    match config:
        case {
            "normalizer": {"normalizers": normaliser},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": str()},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {"end_of_word_suffix": str(), "dropout": None, **model},
            "decoder": None,
        }:
            unsupported = [
                model.get("continuing_subword_prefix"),
                model.get("ignore_merges"),
            ]
            unsupported += [
                t["single_word"] or t["normalized"] for t in config["added_tokens"]
            ]
            return normaliser == _NORMALISER and not any(unsupported)
    return False
