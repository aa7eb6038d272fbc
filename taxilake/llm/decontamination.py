"""Documents that contain benchmark items, found with BM25 and block-max WAND.

The benchmark's items are indexed by term, a term being two neighbouring words:
single words are shared by too many texts to rule a passage out. Each term has
the items holding it in blocks, with the largest BM25 weight of the term and of each block. Weights
are divided by the item's own total, so a passage that holds every term of an
item scores 1. Every document is read as overlapping passages, long enough that
an item always lies whole in one of them, and each passage is a query. WAND skips
items, and whole passages, whose largest possible score stays under the
threshold; everything above it is retrieved.

A retrieved item counts as leaked only if the passage also repeats the wording of
both its parts, the question and the answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.batches import from_texts, map_texts
from taxilake.llm.storage import checkpointed

WORDS = re.compile(rb"[a-z0-9\x80-\xff]+")
BLOCK = 64
K1, B = 1.2, 0.75
SHINGLE = 5
#: Items and bytes of benchmark text in one index; a larger benchmark is searched in several passes, with the same scores.
INDEX_ITEMS, INDEX_BYTES = 50_000, 16 << 20


def words_of(text: bytes) -> list[bytes]:
    return WORDS.findall(text.lower())


def terms_of(words: list[bytes]) -> list[tuple[bytes, bytes]]:
    return list(zip(words, words[1:]))


def question_and_answer(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """An item's words before its last sentence and in it; of a single sentence, the last third is the answer."""
    parts = [w for s in re.split(rb"[.?!\n]+", text) if (w := words_of(s))]
    if len(parts) < 2:
        words = words_of(text)
        cut = len(words) - max(1, len(words) // 3)
        return words[:cut], words[cut:]
    return [w for part in parts[:-1] for w in part], parts[-1]


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's runs of SHINGLE words (or of all its words, if fewer) that stand in the passage."""
    size = min(SHINGLE, len(part))
    if not size:
        return 1.0
    there = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    runs = [tuple(part[i : i + size]) for i in range(len(part) - size + 1)]
    return sum(run in there for run in runs) / len(runs)


@dataclass
class Postings:
    items: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    blocks: list[float] = field(default_factory=list)
    highest: float = 0.0


@dataclass
class Statistics:
    """What BM25 needs to know about a whole benchmark: its items of two or more words, their mean length, and how many hold each term."""

    items: int
    mean: float
    held: dict[tuple[bytes, bytes], int]


def statistics_of(texts: list[bytes]) -> Statistics:
    kept = [w for t in texts if len(w := words_of(t)) > 1]
    return Statistics(len(kept), sum(map(len, kept)) / max(1, len(kept)), Counter(term for w in kept for term in set(terms_of(w))))


class ItemIndex:
    """Inverted index over (item id, text) pairs; items of fewer than two words are left out.

    ``whole`` describes the benchmark that the items are part of, by default just them.
    """

    def __init__(self, items: list[tuple[int, bytes]], threshold: float, whole: Statistics | None = None):
        whole = whole or statistics_of([t for _, t in items])
        kept = [(i, t, w) for i, t in items if len(w := words_of(t)) > 1]
        self.ids = [i for i, _, _ in kept]
        self.parts = [question_and_answer(t) for _, t, _ in kept]
        self.threshold = threshold
        self.longest = max((len(w) for _, _, w in kept), default=1)
        held = whole.held
        self.terms: dict[tuple[bytes, bytes], Postings] = {}
        common = Counter()
        for number, (_, _, words) in enumerate(kept):
            raw = {}
            for term, n in Counter(terms_of(words)).items():
                rarity = np.log(1 + (whole.items - held[term] + 0.5) / (held[term] + 0.5))
                raw[term] = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / whole.mean))
            for term, weight in raw.items():
                postings = self.terms.setdefault(term, Postings())
                postings.items.append(number)
                postings.weights.append(float(weight / sum(raw.values())))
                if self._common(held[term], whole.items):
                    common[number] += postings.weights[-1]
        for postings in self.terms.values():
            postings.blocks = [max(postings.weights[i : i + BLOCK]) for i in range(0, len(postings.items), BLOCK)]
            postings.highest = max(postings.blocks)
        #: The most that common terms can add to any item, and what the others can add at best.
        self.common = max(common.values(), default=0.0)
        self.rare = {t: p.highest for t, p in self.terms.items() if not self._common(held[t], whole.items)}

    @staticmethod
    def _common(held: int, items: int) -> bool:
        return held > max(2, items // 20)

    def passages(self, words: list[bytes]) -> Iterator[list[bytes]]:
        """The stretches of a text that could score above the threshold, judged by their less common terms."""
        terms = terms_of(words)
        places = [i for i, term in enumerate(terms) if term in self.rare]
        reach = np.cumsum([0.0, *(self.rare[terms[i]] for i in places)])
        if reach[-1] + self.common < self.threshold:
            return
        for start in range(0, max(1, len(words) - self.longest), self.longest):
            low, high = bisect_left(places, start), bisect_left(places, start + 2 * self.longest)
            if reach[high] - reach[low] + self.common >= self.threshold:
                yield words[start : start + 2 * self.longest]

    def search(self, passage: list[bytes]) -> list[tuple[int, float]]:
        """(item number, score) of every item that scores at least the threshold, by block-max WAND."""
        lists = [[0, self.terms[t]] for t in set(terms_of(passage)) if t in self.terms]
        found = []
        while lists:
            lists.sort(key=lambda entry: entry[1].items[entry[0]])
            bound, pivot = 0.0, None
            for place, (at, postings) in enumerate(lists):
                bound += postings.highest
                if bound >= self.threshold - 1e-9:
                    pivot = place
                    break
            if pivot is None:
                break
            item = lists[pivot][1].items[lists[pivot][0]]
            while pivot + 1 < len(lists) and lists[pivot + 1][1].items[lists[pivot + 1][0]] == item:
                pivot += 1
            ahead, block = lists[: pivot + 1], 0.0
            for entry in ahead:
                entry[0] = bisect_left(entry[1].items, item, entry[0])
                if entry[0] < len(entry[1].items):
                    block += entry[1].blocks[entry[0] // BLOCK]
            after = item + 1
            if block >= self.threshold - 1e-9:
                score = sum(p.weights[at] for at, p in ahead if at < len(p.items) and p.items[at] == item)
                if score >= self.threshold - 1e-9:
                    found.append((item, score))
            else:  # no item up to the nearest end of these blocks can reach the threshold
                ends = [p.items[min(len(p.items), (at // BLOCK + 1) * BLOCK) - 1] for at, p in ahead if at < len(p.items)]
                following = [lists[pivot + 1][1].items[lists[pivot + 1][0]]] if pivot + 1 < len(lists) else []
                after = max(after, min([*(end + 1 for end in ends), *following]))
            for entry in ahead:
                entry[0] = bisect_left(entry[1].items, after, entry[0])
            lists = [entry for entry in lists if entry[0] < len(entry[1].items)]
        return found

    def leaks(self, text: bytes, least_overlap: float) -> list[tuple[int, float, float, float]]:
        """(item id, score, question overlap, answer overlap) of each item that the text repeats, from its best passage."""
        best: dict[int, tuple] = {}
        for passage in self.passages(words_of(text)):
            for item, score in self.search(passage):
                question, answer = (overlap(part, passage) for part in self.parts[item])
                if min(question, answer) >= least_overlap:
                    best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
        return [(self.ids[item], *values) for item, values in sorted(best.items())]


def _with_term_counts(items: DataFrame) -> tuple[DataFrame, int, float]:
    """``items`` with ``held``, the number of items that hold each of an item's terms; how many items count, and their mean length."""

    def run(columns: list[pa.Array], texts: list[bytes]) -> list[pa.Array]:
        words = [words_of(t) for t in texts]
        terms = [sorted({b" ".join(term) for term in terms_of(w)}) for w in words]
        return [columns[0], pa.array([len(w) for w in words], pa.int64()), pa.array(terms, pa.list_(pa.binary()))]

    split = checkpointed(from_texts(items, ["number"], "text", "number bigint, size bigint, terms array<binary>", run).where("size > 1"))
    terms = split.select("number", F.explode("terms").alias("term"))
    counted = terms.join(terms.groupBy("term").agg(F.count("*").alias("held")), "term")
    held = counted.groupBy("number").agg(F.collect_list(F.struct("term", "held")).alias("held"))
    total = split.agg(F.count("*").alias("items"), F.mean("size").alias("mean")).first()
    return items.join(held, "number", "left"), total.items, total.mean or 1.0


def _indexes(benchmark: DataFrame, threshold: float) -> Iterator[ItemIndex]:
    """The benchmark in indexes of bounded size. All of them weigh terms by the whole benchmark, so a score doesn't depend on the cut."""
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    if size.items <= INDEX_ITEMS and size.bytes <= INDEX_BYTES:
        yield ItemIndex([(r.item_id, bytes(r.text or b"")) for r in items.collect()], threshold)
        return
    numbered = checkpointed(items.withColumn("number", F.monotonically_increasing_id()))
    counted, number, mean = _with_term_counts(numbered)
    part, held, filled = [], {}, 0
    for row in counted.toLocalIterator():
        part.append((row.item_id, bytes(row.text or b"")))
        held.update((tuple(bytes(h.term).split(b" ")), h.held) for h in row.held or [])
        filled += len(part[-1][1])
        if len(part) >= INDEX_ITEMS or filled >= INDEX_BYTES:
            yield ItemIndex(part, threshold, Statistics(number, mean, held))
            part, held, filled = [], {}, 0
    if part:
        yield ItemIndex(part, threshold, Statistics(number, mean, held))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, least_overlap: float = 0.5
) -> DataFrame:
    """One row per document and benchmark item (item_id, text) that it repeats.

    Columns: doc_id, item_id, score (share of the item's BM25 weight),
    question_overlap and answer_overlap. Null or empty texts repeat nothing.
    An item stated twice gives a row for each id.
    """
    context = documents.sparkSession.sparkContext
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))]))
    added = "leaks array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"
    found = None
    for index in _indexes(benchmark, threshold):
        shared = context.broadcast(index)

        def run(texts: list[bytes], shared=shared) -> list[pa.Array]:
            names = [f.name for f in kind.value_type]
            return [pa.array([[dict(zip(names, leak)) for leak in shared.value.leaks(t, least_overlap)] for t in texts], kind)]

        part = map_texts(documents, ["doc_id"], "text", added, run).select("doc_id", F.inline("leaks"))
        found = part if found is None else found.union(part)
    return found
