"""Removing passages that stand earlier in the corpus, by prefix-free parsing.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or before it in the same document. Rows that share an
id, or have none, get an order of their own. Such strings
are far too many to compare one by one, so texts are first parsed into phrases.
A rolling hash over ``TRIGGER`` bytes sets off a new phrase wherever another place has
the lowest hash within the string. Where a phrase ends thus depends on nothing but
the text around it, so repeated text is parsed alike wherever it stands, and
neighbouring phrases overlap by ``LENGTH - 1`` bytes, so every string lies in exactly
one of them.

* The dictionary holds each distinct phrase at its first place in the corpus. All
  other occurrences of a phrase are repeats from end to end.
* Two different phrases can share a string only if they share its trigger. Only
  for those first occurrences the suffixes of the phrases are compared by
  their first ``LENGTH`` bytes; of equal ones all but the first are repeats. Phrases
  with a common trigger meet as they are. Where very many share one, each of
  their suffixes goes by its own hash, so that no group grows with the corpus.

Phrases are compared by 128 bits of hash. Repeats within one stretch of text are
told at once and not sent to the others, so a passage in very many
documents puts few rows into any group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.batches import from_texts
from taxilake.llm.storage import numbered

LENGTH, TRIGGER = 100, 32
#: Bytes whose rolling hashes are computed at once; places within it fit in the low bits of a hash.
STRETCH = 1 << 17
#: Phrases with one trigger that are compared together.
MOST_TOGETHER = 1000
PLACE_BITS = 18

_rng = np.random.default_rng(29)
_SIGNS = _rng.integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.append(np.uint64(1), np.full(STRETCH + LENGTH, _BASE, np.uint64)), dtype=np.uint64)
    _INVERSE = np.cumprod(np.append(np.uint64(1), np.full(STRETCH + LENGTH, pow(_BASE, -1, 1 << 64), np.uint64)), dtype=np.uint64)


def _lowest_places(data: np.ndarray) -> np.ndarray:
    """For each string of LENGTH bytes, the place of the trigger with the lowest hash in it, the first of equal ones."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SIGNS[data] * _POWERS[: len(data)], dtype=np.uint64, out=sums[1:])
    hashes = (sums[TRIGGER:] - sums[:-TRIGGER]) * _INVERSE[: len(data) - TRIGGER + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(_BASE)
    low = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, LENGTH - TRIGGER + 1
    while 2 * width <= wanted:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < wanted:
        low = np.minimum(low[: len(low) - (wanted - width)], low[wanted - width :])
    return (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


def parse(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of some texts: (text number, start, strings in the phrase, place of the trigger), each an array."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - LENGTH + 1, 0))
    within = np.arange(len(owner)) - np.repeat(np.cumsum(np.maximum(sizes - LENGTH + 1, 0)) - np.maximum(sizes - LENGTH + 1, 0), np.maximum(sizes - LENGTH + 1, 0))
    places = np.empty(max(0, len(data) - LENGTH + 1), np.int64)
    for at in range(0, len(places), STRETCH):
        part = data[at : at + STRETCH + LENGTH - 1]
        places[at : at + STRETCH] = _lowest_places(part) + at
    trigger = places[begins[owner] + within]
    first = np.flatnonzero(np.append(True, (trigger[1:] != trigger[:-1]) | (owner[1:] != owner[:-1]))) if len(owner) else owner
    strings = np.diff(np.append(first, len(owner)))
    return owner[first], within[first], strings, trigger[first] - begins[owner[first]]


def _seen_before(ids: np.ndarray, starts: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether a row has an earlier one, by id and start, with the same two hashes."""
    order = np.lexsort((starts, ids, two, one))
    later = np.zeros(len(ids), bool)
    if len(ids):
        later[order[1:]] = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
    return later


def _rows(ids, starts, strings, one, two) -> list[pa.Array]:
    """Output columns; repeats known already get a first hash of their own, so that they form no groups."""
    later = _seen_before(ids, starts, one, two)
    own = (ids * 0x9E3779B1 + starts).astype(np.int64)
    return [pa.array(c) for c in (ids, starts.astype(np.int32), strings.astype(np.int32), np.where(later, own, one), two, later)]


ROWS = "doc_id bigint, start int, strings int, one bigint, two bigint, later boolean"


def _phrases(columns: list[pa.Array], texts: list[bytes]) -> list[pa.Array]:
    owner, start, strings, trigger = parse(texts)
    digest = xxhash.xxh3_64_intdigest
    places = zip(owner.tolist(), start.tolist(), strings.tolist(), trigger.tolist())
    pairs = [(digest(texts[i][t : t + TRIGGER]), digest(texts[i][s : s + n + LENGTH - 1])) for i, s, n, t in places]
    hashes = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
    ids = columns[0].to_numpy()[owner]
    return _rows(ids, start, strings, hashes[:, 0], hashes[:, 1])


SUFFIXES = "doc_id bigint, start int, one bigint, two bigint, phrase binary"


def _suffixes(columns: list[pa.Array], texts: list[bytes]) -> list[pa.Array]:
    """The phrases listed in the second column: whole under their trigger, or each of their suffixes under its hash."""
    rows = []
    digest, half = xxhash.xxh3_128_intdigest, 1 << 63
    for number, phrases, text in zip(columns[0].to_pylist(), columns[1].to_pylist(), texts):
        for phrase in phrases or ():
            start, end = phrase["start"], phrase["start"] + phrase["strings"]
            if phrase["together"]:
                rows.append((number, start, phrase["one"], 0, text[start : end + LENGTH - 1]))
                continue
            for place in range(start, end):
                value = digest(text[place : place + LENGTH])
                rows.append((number, place, (value >> 64) - half, value % (1 << 64) - half, None))
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that an earlier row of the same group holds. Rows come in order of group, document and start."""
    group, seen = None, set()
    for batch in batches:
        found = []
        for number, start, one, two, phrase in zip(*(c.to_pylist() for c in batch.columns)):
            known = group == (one, two, phrase is None)
            if not known:
                group, seen = (one, two, phrase is None), set()
            if phrase is None:
                if known:
                    found.append((number, start, 1))
                continue
            run = 0
            for place in range(len(phrase) - LENGTH + 1):
                string = phrase[place : place + LENGTH]
                if string in seen:
                    run += 1
                    continue
                seen.add(string)
                if run:
                    found.append((number, start + place - run, run))
                    run = 0
            if run:
                found.append((number, start + len(phrase) - LENGTH + 1 - run, run))
        types = [("doc_id", pa.int64()), ("start", pa.int32()), ("strings", pa.int32())]
        columns = [pa.array([row[i] for row in found], kind) for i, (_, kind) in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, [name for name, _ in types])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """number and ``spans`` (start, end in bytes) of the rows (doc_id, text as binary, unique number) with repeats; spans may overlap."""
    group = Window.partitionBy("one")
    order = group.orderBy("two", "doc_id", "start")
    phrases = (
        from_texts(documents, ["number"], "text", ROWS, _phrases)
        .withColumn("later", F.col("later") | F.coalesce(F.lag("two").over(order) == F.col("two"), F.lit(False)))
        .withColumn("mixed", F.min("two").over(group) != F.max("two").over(group))
        .withColumn("together", F.count("*").over(group) <= MOST_TOGETHER)
        .where("later OR mixed")
    )
    repeat, opened = F.struct("start", "strings"), F.struct("start", "strings", "one", "together")
    by_document = phrases.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("later"), repeat)).alias("repeats"), F.collect_list(F.when(~F.col("later"), opened)).alias("open")
    )
    texts = documents.join(by_document.select(F.col("doc_id").alias("number"), "open"), "number", "left")
    # doc_id is not needed, but with the same columns as in remove_repeats() the texts are shuffled once for both joins.
    suffixes = from_texts(texts, ["number", "open", "doc_id"], "text", SUFFIXES, _suffixes)
    sorted_groups = suffixes.repartition("one", "two").sortWithinPartitions("one", "two", F.col("phrase").isNull(), "doc_id", "start")
    found = sorted_groups.mapInArrow(_repeats, "doc_id bigint, start int, strings int")
    spans = found.union(phrases.where("later").select("doc_id", "start", "strings"))
    span = F.struct("start", (F.col("start") + F.col("strings") + (LENGTH - 1)).alias("end"))
    return spans.groupBy(F.col("doc_id").alias("number")).agg(F.collect_list(span).alias("spans"))


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_repeats(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """doc_id, ``kept`` (binary, what is left of the text) and ``removed`` (maximal spans in bytes) of every document.

    Documents are ordered by doc_id, a null id first. A null text counts as an
    empty one. Strings are judged on the whole input, not on what is left. Rows
    that share an id, or have none, are ordered among themselves by a hash of their text.
    """
    texts = numbered(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text")))
    marked = texts.join(repeated_spans(texts), "number", "left")

    def cut(columns: list[pa.Array], texts: list[bytes]) -> list[pa.Array]:
        kept, removed = [], []
        for text, spans in zip(texts, columns[1].to_pylist()):
            gone = _merged(spans or [])
            edges = [0, *(edge for span in gone for edge in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in gone])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [columns[0], pa.array(kept, pa.binary()), pa.array(removed, kind)]

    return from_texts(marked, ["doc_id", "spans"], "text", "doc_id bigint, kept binary, removed array<struct<start:int,end:int>>", cut)
