"""Word counts against plain counting, network gradients against differences, and held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from taxilake.llm import language_model as lm
from taxilake.llm.language_model import HIDDEN, predict, score_documents, score_sequences
from taxilake.llm.recurrent import run_layer

SYMBOLS = 256


def made_up(rng):
    side = rng.choice(["ab", "cd"])  # a text keeps to one of two vocabularies, which only a model with memory can use
    return " ".join(rng.choice(side) + rng.choice("xyz") if rng.random() < 0.9 else f"r{rng.randrange(10**6)}" for _ in range(rng.randint(0, 150)))


def test_baseline_is_exact_and_model_beats_it_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_WORDS", 40)  # most words take the way of rare ones
    rng = random.Random(4)
    texts = [None, "", "ÄB aB Ab", "x " * 5000] + [made_up(rng) for _ in range(6000)]
    rows = [(i, t, i % 7 != 2, 0) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, training boolean, count int")
    found = {r.doc_id: r for r in score_documents(table).collect()}
    words = [[*("".join(c.lower() if c < "\x80" else c for c in t or "").split()), "end"] for t in texts]
    counts = Counter(w for (_, _, used, _), some in zip(rows, words) if used for w in some)
    total, distinct = sum(counts.values()), len(counts)
    assert sorted(found) == list(range(len(texts)))
    for i, some in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in some)
        assert found[i].base_score == pytest.approx(base, abs=1e-6)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(some), sum(counts[w] > 0 for w in some), total)
    held = [r for i, r in found.items() if i % 7 == 2 and i > 3]
    assert sum(r.score for r in held) > 0.93 * sum(r.base_score for r in held)


def test_network_learns_from_every_training_document(spark):
    rows = [(i % 90 or None, f"word{i} and more", i % 7 != 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    model = lm.learn(table, lm.count_words(table, "training"))
    assert model.learned == model.tokens == 4 * sum(used for _, _, used in rows)


def test_vocabulary_grows_with_the_corpus(spark):
    rows = [(i, " ".join(f"word{j}" for j in range(i % 50, 20_000, 50)), True) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    model = lm.learn(table, lm.count_words(table, "training"))
    named = int((model.symbols != lm.OTHER).sum())
    assert named == lm.side_of(20_001) ** 2 - 1 > 1000
    assert model.out["members"].shape[0] * model.out["members"].shape[2] == named + 1


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    layer, out = lm._first_weights(np.ones(SYMBOLS))
    out = {name: (w + rng.normal(0, 0.1, w.shape)).astype(np.float64) for name, w in out.items()}
    states, targets = rng.normal(0, 1, (30, HIDDEN)), rng.integers(0, SYMBOLS, 30)
    logs, grads, _ = predict(out, states, targets, learn=True)
    for name, weights in out.items():
        place = tuple(rng.integers(0, n) for n in weights.shape)
        weights[place] += 1e-5
        assert grads[name][place] == pytest.approx((logs.sum() - predict(out, states, targets).sum()) / 1e-5, rel=1e-2, abs=1e-3)
        weights[place] -= 1e-5


def test_pieces_and_far_scores_change_nothing(monkeypatch):
    rng = np.random.default_rng(6)
    out = {name: rng.normal(0, 30, w.shape) for name, w in lm._first_weights(np.ones(SYMBOLS))[1].items()}
    states, targets = rng.uniform(-1, 1, (50, HIDDEN)), rng.integers(0, SYMBOLS, 50)
    side = out["members"].shape[2]
    scores = np.stack([states @ out["classes"] + out["class_bias"], [s @ out["members"][g] + out["member_bias"][g] for s, g in zip(states, targets // side)]])
    assert abs(scores).max() > 100  # single exponentials of these leave single precision
    wanted = sum(s[np.arange(50), at] - np.logaddexp.reduce(s, axis=1) for s, at in zip(scores, (targets // side, targets % side)))
    whole = predict(out, states, targets, learn=True)
    monkeypatch.setattr(lm, "PIECE", 7)
    logs, grads, towards = predict(out, states, targets, learn=True)
    assert logs == pytest.approx(wanted) and whole[0] == pytest.approx(wanted)
    assert predict({name: w.astype(np.float32) for name, w in out.items()}, states.astype(np.float32), targets) == pytest.approx(wanted, rel=1e-3, abs=1e-3)
    assert np.allclose(towards, whole[2])
    assert all(np.allclose(grads[name], whole[1][name]) for name in out)


def test_copies_are_averaged_by_the_tokens_they_read_and_sent_in_single_precision():
    copies = [lm._first_weights(np.arange(1.0, SYMBOLS + n)) for n in (1, 0)]
    sent = [lm._slices(layer, out, read) for (layer, out), read in zip(copies, (3, 5))]
    flat = [np.concatenate([w.ravel() for part in copy for w in part.values()]) for copy in copies]
    assert [sum(map(len, s["weights"].to_pylist())) for s in sent] == [4 * len(f) for f in flat]
    (added,) = lm._added(iter(sent))
    found = np.concatenate([np.frombuffer(w) for w in added["weights"].to_pylist()])
    assert set(added["read"].to_pylist()) == {8}
    assert np.array_equal(found, flat[0] * np.float64(3) + flat[1] * np.float64(5))


def test_windows_carry_the_state():
    layer, out = lm._first_weights(np.ones(SYMBOLS))
    out["classes"] += np.random.default_rng(2).normal(0, 1, out["classes"].shape).astype(np.float32)
    rng = np.random.default_rng(3)
    sequences = [rng.integers(0, 250, n) for n in (1, 64, 65, 300, 129)]
    state_by_state = []
    for sequence in sequences:
        states, _ = run_layer(layer, np.array([5, *sequence[:-1]])[:, None], np.zeros((1, HIDDEN), np.float32))
        state_by_state.append(predict(out, states[1:, 0], sequence).sum())
    assert score_sequences(layer, out, sequences, 5) == pytest.approx(state_by_state, rel=1e-4)


def test_no_documents(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string, training boolean")).count() == 0


def test_rows_without_an_id_are_one_document(spark):
    rows = [(None, "a b", True), (None, "a", None), (7, "a", True)]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in found} == {None: (5, 5, 5), 7: (2, 2, 5)}
