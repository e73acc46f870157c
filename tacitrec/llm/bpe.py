"""Byte-level BPE encoding and decoding of text columns, using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to the same pair
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So exactly one of the tokens that end a prefix is
compatible with the last token before it. Storing that token for each prefix yields the encoding by backtracking.
It also allows incremental appends and edits without re-encoding the whole text: see :class:`PrefixTable` for a single
piece, and :meth:`Tokenizer.edit` for a column of encoded texts.

Encoding is map-only and needs no shuffle. The vocabulary is broadcast, as its size does not depend on the data.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, lit

from tacitrec.functions.arrow import to_array
from tacitrec.llm.pieces import SPLIT_PATTERN, UNICODE_VERSION, PreTokenizer
from tacitrec.llm.texts import (
    to_list_array,
    byte_view,
    map_chunks,
    lengths_to_offsets,
    iter_weighted_slices,
    concat_ranges,
    sanitize_text,
)

_NO_TOKEN = -1
_MAX_TOKENS = 1 << 21
# Pieces up to this size are vectorized, one byte position at a time; longer ones are too rare to benefit.
_MAX_VECTORIZED_BYTES = 96
# Pieces are deduplicated within each chunk of this size, so each distinct piece is encoded once per chunk.
_CHUNK_BYTES = 1 << 22
# A space after a word always starts a new piece, so an edit cannot affect tokens beyond that boundary.
_UP_TO_LAST_BOUNDARY_PATTERN = re.compile(r"(?s).*\S(?= )|")
_NEXT_BOUNDARY_PATTERN = re.compile(r"(?<=\S) |\Z")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines if line.strip())
        }


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary indexed for suffix lookups and token pair compatibility checks.

    Attributes:
        spellings: the bytes of each token id, or null for an unused id.
        births: each token's merge rank, or -1 for a single-byte token, which needs no merge.
        lefts: the left child in the merge that produces each token; ``rights`` holds the right child.
        merges: the merged token for each token pair, keyed by :func:`_pair_key`.
        edges: a trie of reversed tokens, mapping 256 * node + byte to the child node. Node 0 is the root.
        next_shorter: for each token, the longest token that is a proper suffix of it.
    """

    spellings: pa.Array
    lengths: np.ndarray
    births: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    merges: dict[int, int]
    merge_column: pd.Series
    edges: dict[int, int]
    edge_index: pd.Index
    node_tokens: np.ndarray
    next_shorter: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary. Raise ``ValueError`` if a byte has no token or a token ranks before one of its parts."""
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= _MAX_TOKENS
        ):
            raise ValueError(
                f"a vocabulary needs a token for each of the 256 bytes, and ranks below {_MAX_TOKENS}"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items() if token}
        lengths, merge_ranks, lefts, rights, next_shorter = np.full(
            (5, max(tokens_by_id) + 1), _NO_TOKEN
        )
        merges = {}
        edges = {}
        reachable = {}
        tokens_by_node = {}
        for rank, token in tokens_by_id.items():
            lengths[rank], parts = len(token), _get_final_merge_parts(token, ranks)
            if len(parts) == 2:
                merge_ranks[rank], lefts[rank], rights[rank] = rank, *parts
                merges[_pair_key(*parts)] = rank
            if len(parts) <= 2:
                node = 0
                for byte in reversed(token):
                    node = edges.setdefault(256 * node + byte, len(edges) + 1)
                reachable[token] = tokens_by_node[node] = rank
        if (
            (merge_ranks >= 0)
            & (np.maximum(merge_ranks[lefts], merge_ranks[rights]) > merge_ranks)
        ).any():
            raise ValueError(
                "a token ranks before one of its parts, so the ranks are not an order of merges"
            )
        for token, rank in reachable.items():
            suffixes = (token[i:] for i in range(1, len(token)))
            next_shorter[rank] = next(
                (reachable[suffix] for suffix in suffixes if suffix in reachable),
                _NO_TOKEN,
            )
        vocab_bytes = pa.array(
            [tokens_by_id.get(rank) for rank in range(len(lengths))], pa.binary()
        )
        node_tokens = np.array(
            [tokens_by_node.get(node, _NO_TOKEN) for node in range(len(edges) + 1)]
        )
        lookups = (
            merges,
            pd.Series(merges | {-1: _MAX_TOKENS}),
            edges,
            pd.Index(list(edges)),
        )
        return cls(
            vocab_bytes,
            lengths,
            merge_ranks,
            lefts,
            rights,
            *lookups,
            node_tokens,
            next_shorter,
        )

    def endings(self, data: bytearray, stop: int) -> Iterator[int]:
        """Iterate over the tokens that are suffixes of ``data[:stop]``, longest first."""
        nodes = [0]
        while len(nodes) <= stop and (
            node := self.edges.get(256 * nodes[-1] + data[stop - len(nodes)])
        ):
            nodes.append(node)
        return (
            token
            for token in map(self.node_tokens.item, nodes[:0:-1])
            if token != _NO_TOKEN
        )

    def can_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse order, checking that no pair across the boundary would have merged first.
        """
        rank_limit = _MAX_TOKENS
        while self.merges.get(_pair_key(left, right), _MAX_TOKENS) >= rank_limit:
            if self.births.item(left) > self.births.item(right):
                rank_limit, left = left, self.rights.item(left)
            elif self.births.item(right) >= 0:
                rank_limit = right + 1
                right = self.lefts.item(right)
            else:
                return True
        return False

    def can_follow_each(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Vectorized version of :meth:`can_follow`."""
        is_compatible = np.ones(len(left_ids), bool)
        pair_indices = np.arange(len(left_ids))
        rank_limits = _MAX_TOKENS
        while len(pair_indices):
            merged_ids = self.merge_column.values[
                self.merge_column.index.get_indexer(_pair_key(left_ids, right_ids))
            ]
            is_compatible[pair_indices] = is_valid = merged_ids >= rank_limits
            left_ranks = self.births[left_ids]
            right_ranks = self.births[right_ids]
            active = np.flatnonzero(
                is_valid & (np.maximum(left_ranks, right_ranks) >= 0)
            )
            split_left = (left_ranks > right_ranks)[active]
            pair_indices = pair_indices[active]
            left_ids = left_ids[active]
            right_ids = right_ids[active]
            rank_limits = np.where(split_left, left_ids, right_ids + 1)
            left_ids = np.where(split_left, self.rights[left_ids], left_ids)
            right_ids = np.where(split_left, right_ids, self.lefts[right_ids])
        return is_compatible


def _pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    return left * _MAX_TOKENS + right


def _get_final_merge_parts(token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the ids of a token's parts before its final merge, or more than two ids if merging cannot reach it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, _MAX_TOKENS) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == _MAX_TOKENS:
            break
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


class PrefixTable:
    """The bytes of one piece and the last token of each prefix, updated incrementally on appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self._data = bytearray()
        self.last_tokens = [_NO_TOKEN]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Append bytes, computing only the new prefixes."""
        self.replace(len(self._data), len(self._data), data)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace the bytes in ``[start, stop)`` with ``data`` and return the number of prefixes recomputed.

        Prefixes before the edit are unaffected. Recomputation stops once a run of unchanged entries reaches the maximum
        token length in bytes, since no later entry can change.
        """
        self._data[start:stop] = data
        self.last_tokens[start + 1 : stop + 1] = [_NO_TOKEN] * len(data)
        max_token_length = int(self._vocabulary.lengths.max())
        num_unchanged = 0
        end = start
        while end < len(self._data) and num_unchanged < max_token_length:
            end += 1
            token = self._last_token(end)
            num_unchanged = num_unchanged + 1 if token == self.last_tokens[end] else 0
            self.last_tokens[end] = token
        return end - start

    def _last_token(self, end: int) -> int:
        vocabulary = self._vocabulary
        return next(
            token
            for token in vocabulary.endings(self._data, end)
            if (start := end - vocabulary.lengths.item(token)) == 0
            or vocabulary.can_follow(self.last_tokens[start], token)
        )

    def ids(self) -> list[int]:
        """Return the token ids of the current bytes."""
        reversed_ids, end = [], len(self._data)
        while end:
            reversed_ids.append(self.last_tokens[end])
            end -= self._vocabulary.lengths.item(reversed_ids[-1])
        return reversed_ids[::-1]


def _compute_last_tokens(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the prefix tables of concatenated pieces: for each byte, the last token of the prefix ending there."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    last_tokens = _find_longest_suffix_tokens(
        vocabulary, data, np.repeat(starts, lengths)
    )
    for piece in np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES):
        span = slice(offsets[piece], offsets[piece + 1])
        last_tokens[span] = PrefixTable(vocabulary, data[span].tobytes()).last_tokens[
            1:
        ]
    pieces = np.flatnonzero(lengths <= _MAX_VECTORIZED_BYTES)
    depth = 1
    while len(pieces := pieces[lengths[pieces] > depth]):
        pending = starts[pieces] + depth
        while len(
            pending := pending[vocabulary.lengths[last_tokens[pending]] <= depth]
        ):
            previous_tokens = last_tokens[
                pending - vocabulary.lengths[last_tokens[pending]]
            ]
            pending = pending[
                ~vocabulary.can_follow_each(previous_tokens, last_tokens[pending])
            ]
            last_tokens[pending] = vocabulary.next_shorter[last_tokens[pending]]
        depth += 1
    return last_tokens


def _find_longest_suffix_tokens(
    vocabulary: Vocabulary, data: np.ndarray, piece_starts: np.ndarray
) -> np.ndarray:
    """Find the longest token that ends at each byte without crossing a piece boundary."""
    longest = np.full(len(data), _NO_TOKEN)
    positions = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    depth = 0
    while len(positions):
        nodes = (
            vocabulary.edge_index.get_indexer(256 * nodes + data[positions - depth]) + 1
        )
        tokens = vocabulary.node_tokens[nodes]
        longest[positions[tokens != _NO_TOKEN]] = tokens[tokens != _NO_TOKEN]
        depth += 1
        is_active = (nodes > 0) & (positions - depth >= piece_starts[positions])
        positions = positions[is_active]
        nodes = nodes[is_active]
    return longest


def _encode_pieces(
    vocabulary: Vocabulary, pieces: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and each piece's offset into them. A piece that is itself a token is not split."""
    data, offsets = byte_view(pieces)
    last_tokens = _compute_last_tokens(vocabulary, data, offsets)
    unmergeable = np.flatnonzero((vocabulary.lengths > 1) & (vocabulary.births < 0))
    matches = to_array(
        pc.index_in(
            pieces.cast(pa.binary()), vocabulary.spellings.take(unmergeable)
        ).fill_null(-1)
    )
    last_tokens[offsets[1:][matches >= 0] - 1] = unmergeable[matches[matches >= 0]]
    is_token_end = np.zeros(len(data), bool)
    starts, ends = offsets[:-1], offsets[1:] - 1
    while (in_bounds := ends >= starts).any():
        starts, ends = starts[in_bounds], ends[in_bounds]
        is_token_end[ends] = True
        ends = ends - vocabulary.lengths[last_tokens[ends]]
    return (
        last_tokens[is_token_end].astype(np.int32),
        lengths_to_offsets(is_token_end)[offsets],
    )


def _encode_texts(
    vocabulary: Vocabulary, splitter: PreTokenizer, texts: pa.Array
) -> pa.Array:
    matches = splitter.split(texts)
    pieces = matches.flatten().dictionary_encode()
    ids, offsets = _encode_pieces(vocabulary, pieces.dictionary)
    piece_indices = to_array(pieces.indices)
    counts = np.diff(offsets)[piece_indices]
    text_offsets = lengths_to_offsets(counts)[to_array(matches.offsets)]
    return to_list_array(
        text_offsets, ids[concat_ranges(offsets[piece_indices], counts)]
    )


class Tokenizer:
    """Encodes and decodes text with a single vocabulary, without special tokens.

    All operations are row-wise, so duplicate rows, extra columns and empty tables need no special handling. The
    ``_batch`` methods provide the same operations for use in custom Arrow UDFs.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: Vocabulary,
        pattern: str = SPLIT_PATTERN,
        unicode_version: str = UNICODE_VERSION,
    ):
        self._splitter = PreTokenizer.of(spark, pattern, unicode_version)
        # Broadcast the fields as a plain dict so executors can deserialize them without this package.
        self._shared = spark.sparkContext.broadcast(vars(vocabulary))

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, each pattern match independently. Null or empty text yields an empty array."""

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return self.encode_batch(texts)

        # Without the coalesce, Spark would re-evaluate this UDF for every Python UDF that consumes its result.
        return coalesce(encode(sanitize_text(text)), array())

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return decode(ids)

    def edit(
        self,
        ids: Column | str,
        start: Column | str,
        length: Column | str,
        replacement: Column | str,
    ) -> Column:
        """Replace ``length`` code points of an encoded text at zero-based ``start`` and return the new token ids.

        Only the affected words are re-encoded. The result matches a full re-encode as long as the pattern starts a
        new piece at every space after a word, as the standard patterns do. The span is clipped to the text, and a
        null replacement is treated as empty. The result is null if ``start`` or ``length`` is null, or if the ids do
        not decode to valid UTF-8.
        """

        @arrow_udf("array<int>")
        def edit(
            id_lists: pa.Array,
            starts: pa.Array,
            lengths: pa.Array,
            replacements: pa.Array,
        ) -> pa.Array:
            return self.edit_batch(id_lists, starts, lengths, replacements)

        return edit(ids, start, length, sanitize_text(replacement))

    def append(self, ids: Column | str, text: Column | str) -> Column:
        """Append ``text`` to an encoded text and return the new token ids. See :meth:`edit` for details."""
        return self.edit(ids, lit(sys.maxsize), lit(0), text)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts to lists of token ids. Texts must not be null."""
        encode = partial(
            _encode_texts, Vocabulary(**self._shared.value), self._splitter
        )
        return map_chunks(encode, texts, _CHUNK_BYTES)

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode a batch of token id lists to bytes."""
        vocab_bytes = self._shared.value["spellings"]
        chunks = iter_weighted_slices(_list_lengths(id_lists), 1 << 18)
        return pa.concat_arrays(
            [_decode_to_bytes(vocab_bytes, id_lists[chunk]) for chunk in chunks]
        )

    def edit_batch(
        self,
        id_lists: pa.Array,
        starts: pa.Array,
        lengths: pa.Array,
        replacements: pa.Array,
    ) -> pa.Array:
        """Apply one edit to each list of token ids. Replacements must not be null."""
        edits = (
            column.to_pylist()
            for column in (self.decode_batch(id_lists), starts, lengths, replacements)
        )
        windows = list(
            map(
                partial(_find_edit_window, self._shared.value["lengths"]),
                id_lists,
                *edits,
            )
        )
        reencoded = self.encode_batch(
            pa.array([w.middle if w else "" for w in windows], pa.string())
        )
        edited = [
            w and np.concatenate([w.head, to_array(ids.values), w.tail])
            for w, ids in zip(windows, reencoded)
        ]
        return pa.array(edited, pa.list_(pa.int32()))


@dataclass(frozen=True)
class _EditWindow:
    """The unchanged token ids before and after an edit, and the text between them to re-encode."""

    head: np.ndarray
    middle: str
    tail: np.ndarray


def _find_edit_window(
    token_bytes: np.ndarray,
    ids: pa.ListScalar,
    data: bytes | None,
    start: int | None,
    length: int | None,
    new: str,
) -> _EditWindow | None:
    if None in (data, start, length):
        return None
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    prefix = text[: max(start, 0)]
    suffix = text[max(start, start + length, 0) :]
    left = _UP_TO_LAST_BOUNDARY_PATTERN.match(prefix).end()
    right = _NEXT_BOUNDARY_PATTERN.search(suffix).start()
    tokens = to_array(ids.values)
    byte_bounds = [
        len(prefix[:left].encode()),
        len(data) - len(suffix[right:].encode()),
    ]
    head_end, tail_start = np.searchsorted(
        lengths_to_offsets(token_bytes[tokens]), byte_bounds
    )
    return _EditWindow(
        tokens[:head_end], prefix[left:] + new + suffix[:right], tokens[tail_start:]
    )


def _decode_to_bytes(vocab_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    tokens = to_array(id_lists.flatten().fill_null(_NO_TOKEN))
    parts = vocab_bytes.take(
        pa.array(tokens, mask=(tokens < 0) | (tokens >= len(vocab_bytes)))
    )
    offsets = pa.array(lengths_to_offsets(_list_lengths(id_lists)), pa.int32())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts, mask=id_lists.is_null()), b""
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return to_array(pc.list_value_length(lists).fill_null(0))
