"""Language of a text, from a bidirectional gated recurrent network over bytes.

The network reads a word's bytes from both ends and gives every byte
position a probability for each language. A document's probabilities are the
mean over all its positions. Reading word by word makes the result of a word
the same wherever it stands, so a worker runs the network once for the
distinct words of a stretch of text. All bytes of a text count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.batches import map_texts
from taxilake.llm.recurrent import Adam, Weights, layer_gradients, new_layer, run_layer, softmax
from taxilake.llm.storage import checkpointed

#: Runs of letters in bytes; longer runs, as in scripts without spaces, are read in pieces of this many bytes.
LONGEST = 24
WORDS = re.compile(rb"[a-z\x80-\xff]{1,%d}" % LONGEST)
UNKNOWN = "und"
HIDDEN = 8
BLOCK = 512
KEPT_WORDS = 400_000


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Weights
    back: Weights
    out: Weights


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes (time, words) forwards and backwards, zero after the end; and the words' lengths."""
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max())
    ahead = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width).T
    back = np.frombuffer(b"".join(w[::-1].ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width).T
    return ahead, back, sizes


def _mirrored(states: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """States of the backward reader put at the positions they belong to, and the other way round."""
    place = np.maximum(sizes[None, :] - 1 - np.arange(len(states))[:, None], 0)
    return np.take_along_axis(states, place[:, :, None], axis=0)


def word_probabilities(model: LanguageModel, words: list[bytes]) -> np.ndarray:
    """For each word, every language's probability summed over its byte positions."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    sums = np.zeros((len(words), len(model.languages)), np.float32)
    for at in range(0, len(order), BLOCK):
        chosen = order[at : at + BLOCK]
        ahead, back, sizes = _padded([words[i] for i in chosen])
        start = np.zeros((len(chosen), HIDDEN), np.float32)
        left, right = run_layer(model.ahead, ahead, start)[0][1:], run_layer(model.back, back, start)[0][1:]
        both = np.concatenate([left, _mirrored(right, sizes)], axis=2)
        chances = softmax(both @ model.out["weights"] + model.out["bias"])
        chances[np.arange(len(ahead))[:, None] >= sizes[None, :]] = 0
        sums[chosen] = chances.sum(axis=0)
    return sums


def train(examples: list[tuple[bytes, str]], epochs: int = 4, rate: float = 0.01, seed: int = 5) -> LanguageModel:
    """Fit the network to (word, language) pairs by backpropagation through time; each language weighs the same."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in examples})
    model = LanguageModel(
        languages,
        new_layer(256, HIDDEN, rng),
        new_layer(256, HIDDEN, rng),
        {"weights": np.zeros((2 * HIDDEN, len(languages)), np.float32), "bias": np.zeros(len(languages), np.float32)},
    )
    labels = np.array([languages.index(language) for _, language in examples])
    weight = (len(labels) / len(languages) / np.maximum(np.bincount(labels, minlength=len(languages)), 1))[labels]
    steps = [Adam(rate), Adam(rate), Adam(rate)]
    for epoch in range(epochs):
        for step in steps:
            step.rate = rate * 0.5**epoch
        for chosen in np.array_split(rng.permutation(len(examples)), max(1, len(examples) // 256)):
            ahead, back, sizes = _padded([examples[i][0] for i in chosen])
            start = np.zeros((len(chosen), HIDDEN), np.float32)
            left, kept_left = run_layer(model.ahead, ahead, start)
            right, kept_right = run_layer(model.back, back, start)
            both = np.concatenate([left[1:], _mirrored(right[1:], sizes)], axis=2)
            error = softmax(both @ model.out["weights"] + model.out["bias"])
            error[:, np.arange(len(chosen)), labels[chosen]] -= 1
            error *= (np.arange(len(ahead))[:, None] < sizes[None, :])[:, :, None] * (weight[chosen] / sizes.sum())[None, :, None]
            error = error.astype(np.float32)
            towards = error @ model.out["weights"].T
            # Positions past a word's end have no error, so mirroring them changes nothing.
            mirrored = _mirrored(towards[:, :, HIDDEN:], sizes) * (np.arange(len(ahead))[:, None] < sizes[None, :])[:, :, None]
            flat = both.reshape(-1, 2 * HIDDEN)
            steps[2].step(model.out, {"weights": flat.T @ error.reshape(-1, len(languages)), "bias": error.sum(axis=(0, 1))})
            steps[0].step(model.ahead, layer_gradients(model.ahead, ahead, left, kept_left, towards[:, :, :HIDDEN]))
            steps[1].step(model.back, layer_gradients(model.back, back, right, kept_right, mirrored))
    return model


def _draw(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """About ``most`` of ``rows``, as many of each ``language`` as there are, chosen by a hash of ``key``."""
    counts = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}  # a row for each class of the network
    drawn = F.xxhash64(*key) / 2.0**64 + 0.5
    shares = F.lit(0.0)
    for language, count in counts.items():
        shares = F.when(F.col("language") == language, most / len(counts) / count).otherwise(shares)
    return rows.where(drawn < shares)


def learn_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    most_documents: int = 4_000,
    most_words: int = 40_000,
) -> LanguageModel:
    """Train on about ``most_words`` words of about ``most_documents`` rows that have a text and a language.

    Both are drawn by hash from all such rows, each language getting an equal
    part, so that rare ones are learned too. Their number is fixed, so the words
    fit in the memory of the machine that trains.
    """
    known = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    texts = _draw(known.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")), most_documents, "id")
    split = F.split(F.lower("text"), r"[\x00-\x60\x7b-\x7f]+")
    words = checkpointed(texts.select("id", "language", F.posexplode(split).alias("at", "word")).where("word != ''"))
    examples = [(piece, r.language) for r in _draw(words, most_words, "id", "at").collect() for piece in WORDS.findall(r.word.encode())]
    return train(sorted(examples)) if examples else LanguageModel([], {}, {}, {})


def detect_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, ``lang_pred`` and ``score`` (its mean probability) of every document.

    A text that is null or has no letter, or any text if no language was
    learned, is ``und`` with score 0. Of languages with equal probability the
    first by name is taken.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    seen: dict[bytes, int] = {}
    table: list[np.ndarray] = []

    def run(texts: list[bytes]) -> list[pa.Array]:
        languages = shared.value.languages
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        words = [WORDS.findall(t.lower()) for t in texts] if languages else []
        if len(seen) > KEPT_WORDS:
            seen.clear()
            table.clear()
        fresh = list({w for some in words for w in some}.difference(seen))
        if fresh:
            seen.update(zip(fresh, range(len(seen), len(seen) + len(fresh))))
            table[:] = [np.concatenate([*table, word_probabilities(shared.value, fresh)])]
        for i, some in enumerate(words):
            if some and (re.search(rb"[A-Za-z]", texts[i]) or any(c.isalpha() for c in texts[i].decode("utf-8", "replace"))):
                sums = table[0][np.fromiter(map(seen.__getitem__, some), np.int64, len(some))].sum(axis=0, dtype=np.float64)
                best = int(sums.argmax())
                names[i], scores[i] = languages[best], sums[best] / sums.sum()
        return [pa.array(names), pa.array(scores)]

    return map_texts(documents, [id_column], text_column, "lang_pred string, score double", run)
