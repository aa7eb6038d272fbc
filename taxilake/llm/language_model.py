"""Log-likelihood of whole documents under a gated recurrent language model, beside a unigram baseline.

The corpus is counted in full: every word's count over all training documents
gives the baseline and, within the model, the chance of the words that the
network does not know by name. The network reads the most common words, more of
them the more words the corpus has, and one symbol for all others. It predicts the next symbol in two steps, its class and
then the symbol within the class, and hands its state from one window of the text to
the next, so a document is scored whole.

Counts of the most common words travel to the executors in a table of fixed
size. All rarer words are joined to their counts, so every word gets its exact
count at any size of the corpus. The network learns by truncated
backpropagation on every training document. Each round takes another part of
them, and trains in many tasks at once whose weights are then averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.batches import from_texts
from taxilake.llm.recurrent import Adam, Weights, carried_gradients, carry_state, new_layer
from taxilake.llm.storage import checkpointed

#: Stands for the end of a document in the counts; no word holds white space.
END = b"\n"
OTHER = 0
HIDDEN = 16
WINDOW, ROWS, TRAINED_ROWS = 64, 1024, 128
#: Tokens whose chances are worked out at once.
PIECE = 512
#: Weights that are added up together when copies of the network are averaged.
SLICE = 1 << 16
SLICES = "slice int, read bigint, weights binary"
COMMON_WORDS = 150_000


@dataclass
class LanguageModel:
    """``places`` numbers the common words; ``symbols`` and ``logs`` have each one's symbol and log10(count + 1).

    ``learned`` is the number of tokens that the network was trained on.
    """

    places: dict[bytes, int]
    symbols: np.ndarray
    logs: np.ndarray
    start: int
    tokens: int
    distinct: int
    unnamed: float
    layer: Weights
    out: Weights
    learned: int


def side_of(distinct: int) -> int:
    """How many classes of as many symbols the network has for a corpus of so many distinct words."""
    return max(16, int(3 * distinct**0.25))


def words_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def count_words(documents: DataFrame, training: str) -> DataFrame:
    """word, its ``count`` in documents whose column ``training`` is true, and ``seen`` in all documents."""

    def count(columns: list[pa.Array], texts: list[bytes]) -> list[pa.Array]:
        sides = Counter(), Counter()
        for text, used in zip(texts, columns[0].to_pylist()):
            sides[bool(used)].update(words_of(text))
        words = list({**sides[0], **sides[1]})
        trained = [sides[1][w] for w in words]
        return [pa.array(words, pa.binary()), pa.array(trained, pa.int64()), pa.array([n + sides[0][w] for w, n in zip(words, trained)], pa.int64())]

    parts = from_texts(documents, [training], "text", "word binary, count bigint, seen bigint", count)
    return parts.groupBy("word").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))


def _softmax_at(scores: np.ndarray, targets: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log of each row's softmax at its target, and one over the sum of the row's exponentials, as a column.

    With ``learn``, a row of ``scores`` times that number becomes the gradient of the negative log.
    """
    if max(scores.max(), -scores.min()) > 80:  # beyond that, exponentials leave single precision
        scores -= scores.max(axis=1, keepdims=True)
    at, flat = np.arange(0, scores.size, scores.shape[1]) + targets, scores.reshape(-1)
    chosen = flat.take(at)
    sums = np.exp(scores, out=scores) @ np.ones(scores.shape[1], scores.dtype)
    if learn:
        flat[at] -= sums
    return chosen - np.log(sums), 1 / sums[:, None]


def predict(out: Weights, states: np.ndarray, targets: np.ndarray, learn: bool = False):
    """Natural log probability of each target after its state; with ``learn`` also gradients of their negative sum.

    Targets are taken by class, in pieces whose scores stay in a processor's cache.
    """
    classes_held, hidden, size = out["members"].shape
    order = np.argsort((targets // size).astype(np.uint16), kind="stable")
    group, place = np.divmod(targets[order], size)
    # A last one in each state takes up the biases.
    states = np.concatenate([states[order], np.ones((len(order), 1), states.dtype)], axis=1)
    classes = np.concatenate([out["classes"], out["class_bias"][None]])
    members = np.concatenate([out["members"], out["member_bias"][:, None]], axis=1)
    logs = np.empty(len(order), np.result_type(states, members))
    if learn:
        towards, class_sums, member_sums = np.empty((len(order), hidden), logs.dtype), np.zeros_like(classes), np.zeros_like(members)
    for at in range(0, len(order), PIECE):
        piece = slice(at, at + PIECE)
        here, groups = states[piece], group[piece]
        cuts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(here)]
        spans = [(number, slice(start, end)) for number, start, end in zip(groups[cuts[:-1]].tolist(), cuts, cuts[1:])]
        by_class, within = here @ classes, np.empty((len(here), size), logs.dtype)
        for number, span in spans:
            np.matmul(here[span], members[number], out=within[span])
        (class_logs, class_share), (member_logs, member_share) = _softmax_at(by_class, groups, learn), _softmax_at(within, place[piece], learn)
        logs[piece] = class_logs + member_logs
        if learn:
            class_sums += (here * class_share).T @ by_class
            shared, back = here * member_share, np.empty((len(here), hidden), logs.dtype)
            for number, span in spans:
                member_sums[number] += shared[span].T @ within[span]
                np.matmul(within[span], out["members"][number].T, out=back[span])
            towards[piece] = by_class @ out["classes"].T * class_share + back * member_share
    placed = np.empty_like(logs)
    placed[order] = logs
    if not learn:
        return placed
    flow = np.empty_like(towards)
    flow[order] = towards
    return placed, {"classes": class_sums[:-1], "class_bias": class_sums[-1], "members": member_sums[:, :-1], "member_bias": member_sums[:, -1]}, flow


def _windows(sequences: list[np.ndarray], start: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows over sequences sorted from long to short: (symbols read, symbols to predict, mask), each (time, rows).

    Later windows hold fewer rows, as the shorter sequences end.
    """
    sizes = np.array([len(s) for s in sequences])
    for at in range(0, int(sizes[0]), WINDOW):
        live = int((sizes > at).sum())
        width = min(WINDOW, int(sizes[0]) - at)
        padded = np.zeros((live, width + 1), np.int64)
        for row, sequence in enumerate(sequences[:live]):
            piece = sequence[max(0, at - 1) : at + width]
            padded[row, (at == 0) : (at == 0) + len(piece)] = piece
        if at == 0:
            padded[:, 0] = start
        yield padded[:, :-1].T, padded[:, 1:].T, np.arange(at, at + width)[:, None] < sizes[None, :live]


def score_sequences(layer: Weights, out: Weights, sequences: list[np.ndarray], start: int) -> np.ndarray:
    """Natural log probability of each whole sequence of symbols."""
    scores = np.zeros(len(sequences))
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    for at in range(0, len(order), ROWS):
        chosen = np.array(order[at : at + ROWS])
        state = np.zeros((HIDDEN, len(chosen)), np.float32)
        for read, wanted, mask in _windows([sequences[i] for i in chosen], start):
            live = read.shape[1]
            states, _ = carry_state(layer, read, state[:, :live])
            state, places = states[-1], np.flatnonzero(mask)
            after, wanted = states[1:].swapaxes(1, 2).reshape(-1, HIDDEN)[places], wanted.ravel()[places]
            scores[chosen[:live]] += np.bincount(places % live, predict(out, after, wanted), live)
    return scores


def train_sequences(layer: Weights, out: Weights, sequences: list[np.ndarray], start: int, rate: float) -> None:
    """One pass of truncated backpropagation through time, changing the weights in place."""
    steps, order = (Adam(rate), Adam(rate)), sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    for at in range(0, len(order), TRAINED_ROWS):
        chosen = order[at : at + TRAINED_ROWS]
        state = np.zeros((HIDDEN, len(chosen)), np.float32)
        for read, wanted, mask in _windows([sequences[i] for i in chosen], start):
            # Only the symbols that are read have gradients.
            there, numbers = np.unique(read, return_inverse=True)
            part, read = {**layer, "inputs": layer["inputs"][there]}, numbers.reshape(read.shape)
            states, kept = carry_state(part, read, state[:, : read.shape[1]], learn=True)
            state = states[-1]
            places = np.flatnonzero(mask)
            _, grads, towards = predict(out, states[1:].swapaxes(1, 2).reshape(-1, HIDDEN)[places], wanted.ravel()[places], learn=True)
            flow = np.zeros((mask.size, HIDDEN), np.float32)
            flow[places] = towards / len(towards)
            flow = np.ascontiguousarray(flow.reshape(*mask.shape, HIDDEN).swapaxes(1, 2))
            steps[0].step(layer, carried_gradients(part, read, states, kept, flow), {"inputs": there})
            steps[1].step(out, {name: g / np.float32(len(towards)) for name, g in grads.items()})


def _first_weights(counts: np.ndarray) -> tuple[Weights, Weights]:
    """A network that starts from the symbols' own frequencies."""
    rng = np.random.default_rng(17)
    side = int(np.ceil(np.sqrt(len(counts))))
    table = np.zeros(side * side)
    table[: len(counts)] = counts
    table = np.log((table + 0.01) / (table + 0.01).sum()).reshape(side, side)
    groups = np.log(np.exp(table).sum(axis=1))
    out = {
        "classes": np.zeros((HIDDEN, side)), "class_bias": groups,
        "members": np.zeros((side, HIDDEN, side)), "member_bias": table - groups[:, None],
    }
    return new_layer(side * side, HIDDEN, rng), {name: w.astype(np.float32) for name, w in out.items()}


def _slices(layer: Weights, out: Weights, read: int) -> pa.RecordBatch:
    """All weights in a row, cut into numbered slices, with the tokens ``read`` as their weight in the mean."""
    flat = np.concatenate([w.ravel() for part in (layer, out) for w in part.values()]).astype(np.float32, copy=False)
    cut = [flat[at : at + SLICE].tobytes() for at in range(0, len(flat), SLICE)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(cut)), pa.int32()), pa.array([read] * len(cut), pa.int64()), pa.array(cut, pa.binary())], ["slice", "read", "weights"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each slice over all copies, each times the tokens it has read."""
    reads, sums = Counter(), {}
    for batch in batches:
        for number, read, weights in zip(*(c.to_pylist() for c in batch.columns)):
            reads[number] += read
            sums[number] = sums.get(number, 0) + np.frombuffer(weights, np.float32) * np.float64(read)
    columns = [pa.array(list(sums), pa.int32()), pa.array([reads[i] for i in sums], pa.int64()), pa.array([w.tobytes() for w in sums.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["slice", "read", "weights"])


def _unrolled(flat: np.ndarray, like: Weights) -> Weights:
    ends = np.cumsum([w.size for w in like.values()])
    return {name: flat[end - w.size : end].reshape(w.shape).astype(np.float32) for end, (name, w) in zip(ends, like.items())}


def _sequence(words: list[bytes], symbols: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(symbols.get, words, repeat(OTHER)), np.int64, len(words))


def train_network(documents: DataFrame, symbols: dict[bytes, int], counts: np.ndarray, rounds: int = 3, rate: float = 0.01, task_rows: int = 2000, most_tasks: int = 512):
    """(layer, out, tokens read) after training on every row of ``documents`` (doc_id, text) once.

    Each round takes another part of the rows. Its tasks train copies that are then averaged.
    """
    layer, out = _first_weights(counts)
    rows, learned = documents.count(), 0
    tasks = min(most_tasks, rows // (rounds * task_rows) + 1)
    start = symbols.get(END, OTHER)
    for turn in range(rounds if rows else 0):
        state = documents.sparkSession.sparkContext.broadcast((layer, out))
        dealt = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text").repartition(tasks)

        def run(batches: Iterator[pa.RecordBatch], state=state, turn=turn) -> Iterator[pa.RecordBatch]:
            layer, out = ({name: w.copy() for name, w in part.items()} for part in state.value)
            read = 0
            for batch in batches:
                sequences = [_sequence(words_of((t or "").encode()), symbols) for t in batch.column(0).to_pylist()]
                train_sequences(layer, out, sequences, start, rate / 2**turn)
                read += sum(map(len, sequences))
            if read:
                yield _slices(layer, out, read)

        copies = dealt.mapInArrow(run, SLICES).repartition("slice")
        trained = sorted(copies.mapInArrow(_added, SLICES).collect())
        if not trained:
            continue
        learned += trained[0].read
        flat = np.concatenate([np.frombuffer(r.weights) for r in trained]) / trained[0].read
        within = sum(w.size for w in layer.values())
        layer, out = _unrolled(flat[:within], layer), _unrolled(flat[within:], out)
    return layer, out, learned


def learn(documents: DataFrame, counts: DataFrame, training: str = "training") -> LanguageModel:
    """Fit the network to the training documents, and gather the corpus totals from ``counts``."""
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count_if(F.col("count") > 0).alias("v")).first()
    common = counts.orderBy(F.desc("seen"), "word").limit(COMMON_WORDS).collect()
    named = sorted((r for r in common if r["count"]), key=lambda r: (-r["count"], r.word))[: side_of(totals["v"]) ** 2 - 1]
    symbols = {bytes(r.word): i for i, r in enumerate(named, start=1)}
    known = sum(r["count"] for r in named)
    layer, out, learned = train_network(documents.where(training), symbols, np.array([totals["n"] - known, *(r["count"] for r in named)], float))
    # What the baseline leaves for all words that the network has no symbol for.
    unnamed = totals["n"] + totals["v"] + 1 - known - len(named)
    places = {bytes(r.word): i for i, r in enumerate(common)}
    # The last entry stands for all words without a place.
    numbers = np.array([*(symbols.get(word, OTHER) for word in places), OTHER], np.int64)
    logs = np.array([*(np.log10(r["count"] + 1) for r in common), 0.0])
    start = symbols.get(END, OTHER)
    return LanguageModel(places, numbers, logs, start, totals["n"], totals["v"], float(unnamed), layer, out, learned)


def score_documents(documents: DataFrame, training: str = "training") -> DataFrame:
    """Train on the rows where ``training`` is true and score every document (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, ``base_score`` (log10 probability by counts with
    one added) and ``score`` (that of the model). A null or empty text is a
    lone end. Rows that repeat a doc_id are added up as one document, and so
    are rows without one.
    """
    documents = documents.select("doc_id", F.coalesce(F.col(training), F.lit(False)).alias(training), "text")
    counts = checkpointed(count_words(documents, training))
    model = learn(documents, counts, training)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(columns: list[pa.Array], texts: list[bytes]) -> list[pa.Array]:
        """A row with the sums of each document, and one for each of its rare words with its number."""
        model, sequences, sums = shared.value, [], []
        owners, words, times = [], [], []
        for row, text in enumerate(texts):
            tokens = words_of(text)
            places = np.fromiter(map(model.places.get, tokens, repeat(-1)), np.int64, len(tokens))
            sequence, logs = model.symbols[places], model.logs[places]
            other = sequence == OTHER
            sums.append((len(tokens), int((logs > 0).sum()), int(other.sum()), logs.sum(), logs[other].sum()))
            sequences.append(sequence)
            rare = Counter(tokens[i] for i in np.flatnonzero(places < 0).tolist())
            owners += [row] * len(rare)
            words += rare.keys()
            times += rare.values()
        network = score_sequences(model.layer, model.out, sequences, model.start) / np.log(10)
        ids, none = columns[0], np.zeros(len(owners))
        apart = [f" {i}".encode() for i in ids.to_pylist()]  # no word starts with white space, so these join to nothing
        numbers = [np.concatenate([np.array(column, float), none]) for column in (*zip(*sums), network)]
        return [
            pa.concat_arrays([ids, ids.take(pa.array(owners, pa.int64()))]),
            pa.array([*apart, *words], pa.binary()),
            pa.array([*[0] * len(texts), *times], pa.int64()),
            *map(pa.array, numbers),
        ]

    sums = "n_tokens double, known double, others double, logs double, other_logs double, network double"
    rows = from_texts(documents, ["doc_id"], "text", f"doc_id bigint, word binary, times bigint, {sums}", run)
    count = F.coalesce("count", F.lit(0))
    joined = rows.join(counts.select("word", "count"), "word", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        (F.sum("known") + F.sum(F.when(count > 0, F.col("times")).otherwise(0))).cast("long").alias("n_known"),
        F.sum(F.col("times") * F.log10(count + 1)).alias("rare_logs"),
        *[F.sum(name).alias(name) for name in ("others", "logs", "other_logs", "network")],
    )
    return joined.select(
        "doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (F.col("network") + F.col("other_logs") + F.col("rare_logs") - F.col("others") * float(np.log10(model.unnamed))).alias("score"),
    )
