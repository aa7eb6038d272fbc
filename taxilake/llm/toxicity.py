"""Toxic documents by multiple-instance learning: labels belong to documents, toxicity to sentences.

Every sentence gets its own chance of being toxic from its words. A document
is toxic if at least one sentence is, so its score is the noisy-or of all of
them. Fitting that score to the labels of whole documents teaches the model
which sentences carry the label, and the same sentence chances then locate the
offending ones.

The model learns from a sample of labelled documents of fixed size, so what it
learns from fits in the memory of the machine that fits it. Scores cover every
sentence of every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.batches import map_texts
from taxilake.llm.storage import checkpointed

WORDS = re.compile(rb"[a-z\x80-\xff]+")
#: Starts at the first sign that is neither blank nor an end, so that long runs of blanks are passed over once.
SENTENCES = re.compile(rb"[^.!?\s][^.!?\n]*")


@dataclass
class ToxicityModel:
    """Weight of each telling word, and the level of a sentence without any."""

    weights: dict[bytes, float]
    level: float


def _telling_words(labelled: DataFrame, label: str, most: int, least_evidence: float) -> list[bytes]:
    """Words found clearly more often in documents with the label, by the likelihood ratio of the two rates."""

    def distinct(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array([sorted(set(WORDS.findall(t.lower()))) for t in texts], pa.list_(pa.binary()))]

    sides = labelled.agg(F.count("*").alias("all"), F.coalesce(F.sum(label), F.lit(0)).alias("toxic")).first()
    if not 0 < sides["toxic"] < sides["all"]:
        return []
    words = map_texts(labelled, [label], "text", "words array<binary>", distinct)
    counts = words.select(label, F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum(label).alias("k"))
    rate = sides["toxic"] / sides["all"]
    k, n = F.col("k"), F.col("n")
    ratio = 2 * (k * F.log(k / (n * rate)) + F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - rate)))).otherwise(0.0))
    chosen = counts.where(k > n * rate).withColumn("evidence", ratio).where(F.col("evidence") >= least_evidence)
    return [bytes(r.word) for r in chosen.orderBy(F.desc("evidence"), "word").limit(most).collect()]


def _sentence_words(text: bytes, known: dict[bytes, int]) -> tuple[int, list[list[int]]]:
    """Number of sentences without telling words, and the telling words of the others."""
    sentences = SENTENCES.findall(text)
    if known.keys().isdisjoint(WORDS.findall(text)):
        return len(sentences), []
    hits = [[known[w] for w in set(WORDS.findall(s)) if w in known] for s in sentences]
    told = [sorted(h) for h in hits if h]
    return len(sentences) - len(told), told


def fit(bags: list[tuple[int, list[list[int]], int]], words: int, steps: int = 1500, rate: float = 0.1, decay: float = 1e-6):
    """Weights and level that make the noisy-or over sentences match the documents' labels.

    ``bags`` holds (plain sentences, telling words of the others, label).
    """
    plain = np.array([b[0] for b in bags], float)
    label = np.array([b[2] for b in bags], float)
    owner = np.array([i for i, b in enumerate(bags) for _ in b[1]], int)
    told = [s for b in bags for s in b[1]]
    sentence = np.repeat(np.arange(len(told)), [len(s) for s in told]).astype(int)
    word = np.array([w for s in told for w in s], int)
    values, mean, square = np.zeros(words + 1), 0.0, 0.0
    values[-1] = -5.0
    for step in range(1, steps + 1):
        signal = values[-1] + np.bincount(sentence, values[word], len(told))
        none = np.logaddexp(0, values[-1]) * plain + np.bincount(owner, np.logaddexp(0, signal), len(bags))
        push = np.where(label == 1, -1 / np.expm1(np.maximum(none, 1e-9)), 1.0) / len(bags)
        through = push[owner] / (1 + np.exp(-signal))
        grad = np.append(np.bincount(word, through[sentence], words), 0.0)
        grad[-1] = through.sum() + (push * plain).sum() / (1 + np.exp(-values[-1]))
        grad[:-1] += decay * values[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad * grad
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
    return values[:-1], float(values[-1])


def label_documents(documents: DataFrame, labels: DataFrame, label: str = "toxic", most_documents: int = 30_000) -> DataFrame:
    """doc_id, text and label of at most ``most_documents`` documents, drawn from all labelled ones by a hash of the id.

    So few labels fit in a broadcast, and no text has to move to meet its own.
    """
    drawn = labels.where(F.col(label).isin(0, 1)).select("doc_id", label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    return checkpointed(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def learn_toxicity(
    labelled: DataFrame,
    label: str = "toxic",
    most_words: int = 2_000,
    least_evidence: float = 16.0,
) -> ToxicityModel:
    """Fit the model to ``labelled`` (doc_id, text and a 0/1 ``label``; rows without a label are left out).

    Every row is held in memory as the telling words of its sentences. Without
    both labels nothing can be learned and every score is near 0.
    """
    labelled = labelled.where(F.col(label).isin(0, 1)).select("doc_id", "text", F.col(label).cast("int").alias(label))
    known = {word: i for i, word in enumerate(_telling_words(labelled, label, most_words, least_evidence))}

    def bags(texts: list[bytes]) -> list[pa.Array]:
        found = [_sentence_words(t.lower(), known) for t in texts]
        return [pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.list_(pa.list_(pa.int32())))]

    rows = map_texts(labelled, [label], "text", "plain int, told array<array<int>>", bags).collect()
    if not known or not rows:
        return ToxicityModel({}, -20.0)
    weights, level = fit([(r.plain, r.told, r[label]) for r in rows], len(known))
    return ToxicityModel(dict(zip(known, weights.tolist())), level)


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None, text_column: str = "text") -> DataFrame:
    """``keep`` (default: doc_id), ``toxicity`` (0 to 1) and ``offending``, the sentences more likely toxic than not.

    ``offending`` lists (start, end, chance), positions in code points. A
    null or empty text scores 0 and has none.
    """
    weights, level = model.weights, model.level

    def run(texts: list[bytes]) -> list[pa.Array]:
        scores, places = [], []
        plain = np.logaddexp(0, level)
        for text in texts:
            lower, none, found = text.lower(), 0.0, []
            if weights.keys().isdisjoint(WORDS.findall(lower)):
                none = plain * len(SENTENCES.findall(lower))
            else:
                for s in SENTENCES.finditer(lower):
                    signal = level + sum(weights.get(w, 0.0) for w in set(WORDS.findall(s[0])))
                    none += np.logaddexp(0, signal)
                    if signal > 0:
                        start = len(text[: s.start()].decode("utf-8", "replace"))
                        size = len(text[s.start() : s.end()].decode("utf-8", "replace"))
                        found.append({"start": start, "end": start + size, "chance": 1 / (1 + np.exp(-signal))})
            scores.append(-np.expm1(-none))
            places.append(found)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))
        return [pa.array(scores, pa.float64()), pa.array(places, kind)]

    added = "toxicity double, offending array<struct<start:int,end:int,chance:double>>"
    return map_texts(documents, keep or ["doc_id"], text_column, added, run)
