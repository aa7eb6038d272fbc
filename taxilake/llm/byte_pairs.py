"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the vocabulary's split pattern, and each piece is
encoded alone by folding ranked merges over its bytes. A piece never runs
across the end of a word, so a word with the white space before it always gives
the same ids: each worker encodes a distinct word once and keeps its ids. The
table of kept words has a fixed size; words beyond it are encoded each time.
Decoding concatenates the byte string of each id.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.batches import map_texts

#: White space by the Unicode property; Python's own ``\s`` also takes the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The vocabulary's split pattern: contractions, letters, numbers, other signs, white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+|[" + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+"
)
#: Where a text may be cut without changing its pieces: before white space, and after letters that another ASCII sign ends.
WORDS = re.compile(rf"[{SPACE}]*[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?=[\x00-@\[-`{{-\x7f]|$)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
KEPT_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: neighbours with the lowest rank merge first, the leftmost of equal ones before the others."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    queue = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(queue)
    while queue:
        _, left, end = heapq.heappop(queue)
        right = after[left]
        if right >= size or right < 0 or after[right] != end:
            continue  # one of the two has merged with another neighbour since
        after[left], after[right] = end, -1
        if end < size:
            before[end] = left
            if (pair := piece[left : after[end]]) in ranks:
                heapq.heappush(queue, (ranks[pair], left, after[end]))
        if before[left] >= 0 and (pair := piece[before[left] : end]) in ranks:
            heapq.heappush(queue, (ranks[pair], before[left], end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class _KnownWords(dict):
    """Word to its ids as packed 32-bit numbers, filled on demand up to KEPT_WORDS entries."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = [i for piece in PIECES.findall(word) for i in merge(piece.encode(), self.ranks)]
        packed = array("i", ids).tobytes()
        if len(self) < KEPT_WORDS and len(word) < 100:
            self[word] = packed
        return packed


_known: dict[str, _KnownWords] = {}  # of this worker, by rank file


def encode(documents: DataFrame, rank_file: str, keep: Sequence[str] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """``keep`` and ``token_ids`` (array<int>) of every document's whole text; a null or empty text has no ids.

    ``rank_file`` is read on the calling machine. Its table, fixed by the
    vocabulary and not by the data, goes to the executors as a broadcast.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(texts: list[bytes]) -> list[pa.Array]:
        known = _known.setdefault(rank_file, _KnownWords(ranks.value))
        packed = [b"".join(map(known.__getitem__, WORDS.findall(t.decode("utf-8", "replace")))) for t in texts]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)]

    return map_texts(documents, keep, text_column, "token_ids array<int>", run)


def decode(encoded: DataFrame, rank_file: str, ids_column: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded`` (binary), the bytes its ids stand for; null ids decode to nothing."""
    pieces = sorted(read_ranks(rank_file).items(), key=lambda item: item[1])
    table = encoded.sparkSession.sparkContext.broadcast({rank: piece for piece, rank in pieces})

    @F.arrow_udf("binary")
    def joined(ids: pa.Array) -> pa.Array:
        piece = table.value.__getitem__
        return pa.array([b"".join(map(piece, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in ids], pa.binary())

    return encoded.withColumn("decoded", joined(F.col(ids_column)))
