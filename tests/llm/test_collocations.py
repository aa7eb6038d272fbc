"""Phrases against counts of every phrase of a small corpus."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard

from taxilake.llm import collocations
from taxilake.llm.collocations import mine_collocations


def slow_phrases(rows, least, most):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            held = counts.setdefault(lang, Counter())
            for size in range(1, 5):
                held.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, held in counts.items():
        candidates = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        rows = []
        for phrase, a in candidates.items():
            inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(q) > len(phrase) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(2_000_000 * a // (held[phrase[:k]] + held[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), held[phrase[:k]], held[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def corpus():
    rng = random.Random(4)
    words = ["oak", "Elm", "ÉLAN", "fir", "ash", "yew box", "nut", "a", "'s", "#1"]
    stock = ["New York City Hall", "au jour d hui", "x y", "the the the the the"]
    rows = [(None, None), ("en", ""), ("de", " \t\n.,;"), ("fr", "Oak"), ("und", "oak elm oak elm")]
    for i in range(400):
        parts = [rng.choice([rng.choice(words), rng.choice(words), rng.choice(stock)]) for _ in range(rng.randint(1, 60))]
        rows.append((rng.choice(["en", "fr", None]), "".join(p + rng.choice([" ", "  ", "\t", " ", ". ", "\n", ","]) for p in parts)))
    return rows + [("en", "New York City Hall. " * 30_000)]


@pytest.mark.parametrize("shard, bucket", [(collocations.SHARD_BYTES, collocations.BUCKET_WORDS), (9000, 5000)])
def test_phrases_match_counts_of_all_phrases(spark, scratch_dir, monkeypatch, shard, bucket):
    monkeypatch.setattr(collocations, "BUCKET_WORDS", bucket)
    rows = corpus()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, size int, phrase string").repartition(5)
    found = mine_collocations(table, f"{scratch_dir}/index", least=30, most=40, shard_bytes=shard)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == slow_phrases(rows, 30, 40)


def test_no_task_gets_all_phrases(spark, scratch_dir, capsys):
    rows = spark.createDataFrame([("en", "oak elm fir ash. " * 40)], "lang string, text string")
    mine_collocations(rows, f"{scratch_dir}/index").explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert len(joins) == 4 and not [line for line in joins if "Broadcast" in line and ("phrase" in line or "left" in line or "right" in line)]


def test_shards_learn_which_hashes_are_frequent_by_bits():
    found = np.array([7, 1 << 39, 3, 7, (1 << 40) - 1], np.uint64)
    order, parts = collocations._dealt(found, 4)
    assert found[order].tolist() == sorted(found.tolist()) and list(parts) == [0, 2, 3]
    bits = {0: [False, True, True], 3: [True]}
    marks = {bucket: zstandard.compress(np.packbits(b).tobytes()) for bucket, b in bits.items()}
    assert collocations._marked(found, marks, 4).tolist() == [True, False, False, True, True]


def test_nothing_to_count(spark, scratch_dir):
    none = spark.createDataFrame([], "lang string, text string")
    assert mine_collocations(none, f"{scratch_dir}/none").count() == 0
    blank = spark.createDataFrame([("en", None), (None, "a b")], "lang string, text string")
    assert mine_collocations(blank, f"{scratch_dir}/blank").count() == 0
