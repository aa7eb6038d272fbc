"""Removed bytes against a comparison of every string of the corpus."""

import random

import pytest

from taxilake.llm import repeated_text
from taxilake.llm.repeated_text import LENGTH, remove_repeats


def slow_removal(texts):
    seen, kept = set(), {}
    for number in sorted(texts):
        text = (texts[number] or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - LENGTH + 1):
            string = text[at : at + LENGTH]
            if string in seen:
                gone[at : at + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        runs = [i for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1])]
        kept[number] = bytes(b for b, g in zip(text, gone) if not g), sum(gone), len(runs)
    return kept


@pytest.mark.parametrize("together", [repeated_text.MOST_TOGETHER, 3])
def test_removal_matches_comparison_of_all_strings(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_text, "MOST_TOGETHER", together)
    rng = random.Random(12)
    fresh = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    shared = [fresh(rng.choice([99, 100, 101, 150, 400, 1500])) for _ in range(12)]
    texts = {-5: None, 0: "", 3: "a" * 99, 4: "a" * 100, 5: "a" * 101, 6: "ab" * 3000, 7: fresh(300_000)}
    for i in range(10, 330):
        texts[i] = "".join(rng.choice([fresh(rng.randint(0, 300)), rng.choice(shared), rng.choice(shared)[17:]]) for _ in range(rng.randint(0, 8)))
    for i in range(400, 440):
        texts[i] = texts[rng.randrange(10, 330)]
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int").repartition(7)
    rows = remove_repeats(table).collect()
    found = {r.doc_id: (bytes(r.kept), sum(s.end - s.start for s in r.removed), len(r.removed)) for r in rows}
    assert len(rows) == len(texts)
    assert found == slow_removal(texts)
    assert remove_repeats(table.limit(0)).count() == 0


def test_rows_that_share_an_id_or_have_none_lose_repeats_too(spark):
    rng = random.Random(3)
    passage, other = ("".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(2))
    rows = [(None, passage), (None, passage), (1, passage), (1, other), (1, other), (2, "x" + other + "y"), (2, "short"), (2, "short")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = sorted(((r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(table).collect()), key=str)
    kept = [(None, passage), (None, ""), (1, ""), (1, other), (1, ""), (2, "xy"), (2, "short"), (2, "short")]
    assert found == sorted(kept, key=str)


def test_a_single_row_without_an_id_loses_its_own_repeats(spark):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(300))
    table = spark.createDataFrame([(None, passage + "|" + passage), (4, "|")], "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(table).collect()} == {None: passage + "|", 4: "|"}
