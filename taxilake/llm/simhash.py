"""Near-duplicate documents by SimHash, searched with multi-index hashing.

A document's fingerprint is a majority vote over the 64-bit hashes of its
word shingles, so texts that share most shingles differ in few bits. Two
fingerprints within ``max_distance`` bits agree to within
``max_distance // segments`` bits on at least one of their ``segments``
slices. Every distinct fingerprint is therefore stored once per segment, and
looked up with every value in a small Hamming ball around its own segment; the
join keeps a match only if the complete fingerprints are close enough.

Equal fingerprints are merged before the search, so thousands of copies cost
one row. Connected groups come from :mod:`taxilake.llm.components`.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.llm.batches import map_texts
from taxilake.llm.components import connected_components
from taxilake.llm.storage import checkpointed

HASH_SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of UTF-8 ``text`` as a signed integer; 0 for a text without words.

    Words are runs between ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype=">u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``simhash`` (bigint). A null text counts as empty."""

    def run(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())]

    return map_texts(documents, [id_column], text_column, "simhash bigint", run)


def _segments(count: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each of ``count`` nearly equal slices of a fingerprint."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment_value(low: int, width: int) -> Column:
    return F.shiftrightunsigned("simhash", low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _ball(number: int, low: int, width: int, radius: int) -> Column:
    """Array of (segment, value): all values within ``radius`` bits of the row's own segment and not above it.

    Of two fingerprints whose segments differ, only the larger one looks for the smaller.
    """
    own = _segment_value(low, width)
    flips = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    ball = F.filter(F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: own.bitwiseXOR(flip)), lambda v: v <= own)
    return F.transform(ball, lambda value: F.struct(F.lit(number).alias("segment"), value.alias("value")))


def close_fingerprints(distinct: DataFrame, max_distance: int, segments: int = 3) -> DataFrame:
    """Pairs (``a``, ``b``) of different values of ``simhash`` at most ``max_distance`` bits apart.

    ``distinct`` holds every fingerprint once. Each pair comes out once for
    every segment and flip that finds it.
    """
    slices = list(enumerate(_segments(segments)))
    table = [F.struct(F.lit(i).alias("segment"), _segment_value(*bits).alias("value")) for i, bits in slices]
    probes = [_ball(i, *bits, max_distance // segments) for i, bits in slices]
    stored = distinct.select(F.col("simhash").alias("b"), F.inline(F.array(*table)))
    asked = distinct.select(F.col("simhash").alias("a"), F.inline(F.concat(*probes)))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return asked.join(stored, ["segment", "value"]).where(near).select("a", "b")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``simhash`` and ``component_id``, the smallest id reachable over close fingerprints.

    Documents without words share fingerprint 0 and so form one group. A
    repeated id keeps a row per occurrence. An empty table gives no rows.
    """
    marked = checkpointed(fingerprints(documents, shingle_words, id_column, text_column))
    links = close_fingerprints(marked.select("simhash").distinct(), max_distance)
    roots = connected_components(links).withColumnRenamed("node", "simhash")
    grouped = marked.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    smallest = grouped.groupBy("root").agg(F.min(id_column).alias("component_id"))
    return grouped.join(smallest, "root").select(id_column, "simhash", "component_id")
