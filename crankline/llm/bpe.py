"""Byte-level BPE encoding and decoding using the merge ranks of a published vocabulary.

Text is pre-tokenized into pieces with a regex, then each piece's bytes are merged pairwise, lowest rank
first and leftmost on ties. A segment tree over byte positions tracks the next pair to merge, so a piece
of n bytes takes O(n log n) time. Encoding and decoding are both row-wise and require no shuffle.
"""

import base64
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from crankline.llm.tasks import (
    sanitize_utf8,
    with_small_arrow_batches,
    pack_lists,
    unpack_lists,
)

# Pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16. `regex` may recognize them, but tiktoken does not.
_AFTER_UNICODE_16 = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_RANGES = "".join(
    "-".join(chr(int(end, 16)) for end in span.split("-"))
    for span in _AFTER_UNICODE_16.split()
)
# Match one wide range first, because it rejects most characters in a single test.
_NEWER_CHARACTER = re.compile(
    f"[{_NEWER_RANGES[0]}-{_NEWER_RANGES[-1]}](?<=[{_NEWER_RANGES}])"
)
_NONCHARACTER = "\uffff"

# Maximum number of short pieces in each task's token id cache (about 80 MB).
_REMEMBERED_PIECES = 500_000
_MAX_CACHED_LENGTH = 32
_NO_PAIR = 2**62


@dataclass(frozen=True)
class Vocabulary:
    """Mapping of tokens to merge ranks, which also serve as token ids. Must include all 256 single-byte tokens."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Only the driver needs access to the file."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Encode the `text` column to token ids in `output`, replacing any existing column of that name.

    There are no special tokens and no length limit. Null or empty text yields an empty array. All rows are
    preserved, including duplicates, empty input yields empty output, and other columns pass through unread.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = regex.compile(pattern)
        encode_piece = _PieceIdCache(broadcast_ranks.value).__getitem__
        for batch in batches:
            packed = [
                bytearray().join(map(encode_piece, split_pieces(doc, splitter)))
                for doc in batch.to_pylist()
            ]
            yield pack_lists([np.frombuffer(ids, np.int32) for ids in packed], np.int32)

    return with_small_arrow_batches(docs).withColumn(
        output, encode_batches(sanitize_utf8(text))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode the `ids` column to bytes in `output`, replacing any existing column of that name.

    The output is binary because a slice of ids may end mid-character. A null or empty array yields empty bytes.
    An array containing a null or unknown id yields null. All rows and other columns are preserved.
    """
    ranks = df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(ranks.value.keys(), pa.binary())
        vocab_ids = pa.array(ranks.value.values(), pa.int32())
        for batch in batches:
            flat_ids, offsets = unpack_lists(batch)
            token_bytes = tokens.take(pc.index_in(flat_ids, value_set=vocab_ids))
            yield pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")

    return with_small_arrow_batches(df).withColumn(output, decode_batches(ids))


def split_pieces(text: str, splitter: "regex.Pattern") -> list[str]:
    """Pre-tokenize `text` with `splitter`, treating post-Unicode 16 characters as unassigned to match tiktoken."""
    if text.isascii() or not _NEWER_CHARACTER.search(text):
        return splitter.findall(text)
    masked = _NEWER_CHARACTER.sub(_NONCHARACTER, text)
    return [text[match.start() : match.end()] for match in splitter.finditer(masked)]


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece and return its token ids.

    Leaf i of the segment tree represents the pair whose left token starts at byte i. It stores
    rank * size + i, so the minimum at the root is the leftmost pair with the lowest rank.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))

    def get_pair_priority(start: int) -> int:
        middle = next_start[start]
        rank = ranks.get(piece[start : next_start[middle]]) if middle < size else None
        return _NO_PAIR if rank is None else rank * size + start

    def update_tree(start: int, priority: int) -> None:
        node = size + start
        while node and tree[node] != priority:
            tree[node] = priority
            if tree[node ^ 1] < priority:
                priority = tree[node ^ 1]
            node >>= 1

    tree = [_NO_PAIR] * size + [get_pair_priority(start) for start in range(size)]
    for parent in range(size - 1, 0, -1):
        tree[parent] = min(tree[2 * parent], tree[2 * parent + 1])

    while tree[1] != _NO_PAIR:
        left = tree[1] % size
        right = next_start[left]
        next_start[left] = next_start[right]
        prev_start[next_start[left]] = left
        update_tree(right, _NO_PAIR)
        if left:
            update_tree(prev_start[left], get_pair_priority(prev_start[left]))
        update_tree(left, get_pair_priority(left))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class _PieceIdCache(dict):
    """Cache of each piece's token ids as packed 32-bit integers. BPE merges run only on a cache miss."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", merge_piece(piece.encode(), self._ranks)).tobytes()
        if len(piece) <= _MAX_CACHED_LENGTH:
            if len(self) >= _REMEMBERED_PIECES:
                self.clear()
            self[piece] = packed
        return packed
