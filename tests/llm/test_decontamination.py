"""Leaked benchmark items: WAND against scoring every item, and planted copies among clean texts."""

import random

import pytest

from taxilake.llm import decontamination
from taxilake.llm.decontamination import ItemIndex, find_leaks, terms_of, words_of


@pytest.fixture(scope="module")
def items():
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioklmnrst") for _ in range(rng.randint(2, 6))) for _ in range(150)]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    return [(i * 7, f"{sentence(rng.randint(8, 20))} {sentence(rng.randint(2, 9))}") for i in range(300)]


def test_search_finds_what_scoring_every_item_finds(items):
    index, rng, found = ItemIndex([(i, t.encode()) for i, t in items], 0.3), random.Random(4), 0
    for _ in range(400):
        passage = [w for _, t in rng.sample(items, 3) for w in words_of(t.encode())]
        cut = rng.randrange(len(passage))
        passage = passage[cut:] + passage[: cut // 2]
        scores = {}
        for term in set(terms_of(passage)):
            if term in index.terms:
                for item, weight in zip(index.terms[term].items, index.terms[term].weights):
                    scores[item] = scores.get(item, 0) + weight
        expected = {item for item, score in scores.items() if score >= 0.3}
        assert {item for item, _ in index.search(passage)} == expected
        found += len(expected)
    assert found > 400


def test_planted_items_are_found_and_clean_texts_left(spark, items):
    rng = random.Random(5)
    filler = lambda: " ".join(rng.choice(["river", "stone", "cloud", "grass", "light"]) for _ in range(rng.randint(0, 900)))
    rows = [(i, f"{filler()} {items[i][1].upper()} {filler()}") for i in range(40)]
    rows += [(100 + i, filler()) for i in range(40)]
    question = items[50][1].split(". ")[0]
    rows += [(200, None), (201, ""), (202, question + ". Something else was answered here"), (203, items[3][1] + items[4][1])]
    texts = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (9000, None), (9001, ""), (9002, "One"), (9003, items[0][1])], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(texts, benchmark).collect()}
    assert found == {(i, items[i][0]) for i in range(40)} | {(0, 9003), (203, items[3][0]), (203, items[4][0])}
    assert find_leaks(texts, benchmark.limit(0)).count() == find_leaks(texts.limit(0), benchmark).count() == 0


def test_scores_do_not_depend_on_how_the_benchmark_is_cut(spark, items, monkeypatch):
    rng = random.Random(6)
    texts = []
    for number in range(60):
        words = items[number][1].split()
        texts.append((number, " ".join(words[rng.randrange(4) :] + items[number + 60][1].split()[: rng.randrange(12)])))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (9000, None), (9001, "One"), (9002, items[0][1])], "item_id long, text string")
    found = lambda: {(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(documents, benchmark, threshold=0.4).collect()}
    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 90)
    assert len(whole) > 50 and min(whole.values()) < 0.9
    assert found() == whole
