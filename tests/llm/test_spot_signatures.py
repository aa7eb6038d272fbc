"""Spot signatures and their comparisons against a plain computation over all pairs."""

import itertools
import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from taxilake.llm.spot_signatures import ANCHORS, BLOCK_ROWS, CHAIN_ANCHORS, LOWEST, ONE_IN, chain_spots, compare_with_next, likeness, near_duplicates, spots


def slow_spots(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    items, run = [], []
    for word in words:
        run.append(word)
        if word not in ANCHORS:
            items.append(run)
            run = []
    hashes = {}
    for item, after in zip(items, [*items[1:], [""]]):
        value = xxhash.xxh64_intdigest(after[-1], xxhash.xxh64_intdigest("_".join(item), 42))
        hashes[value - (value >> 63 << 64)] = len(item) > 1
    return {h for h, anchored in hashes.items() if anchored or h % ONE_IN == 0} | set(sorted(hashes)[:LOWEST])


def made_up(rng, size):
    return " ".join(rng.choice([*ANCHORS[:12], *(f"word{i}" for i in range(80))]) for _ in range(size)) + " end."


def test_spots_match_plain_search(spark):
    rng = random.Random(6)
    texts = [made_up(rng, rng.randint(1, 300)) for _ in range(200)] + ["The House, of THE roof; is-red end", "été dé end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", spots(F.col("text")).alias("found")).collect()
    assert {r.id: r.found for r in rows} == {i: sorted(slow_spots(t)) for i, t in enumerate(texts)}


def test_a_first_anchor_changes_only_the_spots_around_it(spark):
    words = [f"word{i}" for i in range(40)]
    with_anchor = [*words[:20], "the", *words[20:]]
    table = spark.createDataFrame([(" ".join(words), " ".join(with_anchor))], "a string, b string")
    assert table.select(likeness(spots(F.col("a")), spots(F.col("b")))).first()[0] > 0.9


def test_edited_text_and_next_document(spark):
    rng = random.Random(8)
    size = 3 * BLOCK_ROWS
    ids = rng.sample(range(-(10**12), 10**12), size - 3) + list(range(3))
    texts = {i: made_up(rng, rng.randint(0, 20)) for i in ids}
    texts |= dict(zip(ids[:5], [None, "", "é", "🙂🙂x", "a" * 50_000]))
    table = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()], "doc_id long, text string, edited string").repartition(5)
    order, rows = sorted(ids), {r.doc_id: r for r in compare_with_next(table).collect()}
    assert sorted(rows) == order
    for i, following in zip(order, order[1:] + order[:1]):
        text, after, half = texts[i] or "", texts[following] or "", len(texts[i] or "") // 2
        assert rows[i].edited == text[: len(text) - half] + after[:half]
        ours, theirs = set(rows[i].spots), set(rows[following].spots)
        assert abs(rows[i].near_next - len(ours & theirs) / len(ours | theirs)) < 1e-12
        assert 0 <= rows[i].near_edited <= 1
    single = compare_with_next(table.where(F.col("doc_id") == ids[0])).collect()
    assert [r.near_next for r in single] == [1.0]
    assert compare_with_next(table.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(3), []
    for _ in range(30):
        words = made_up(rng, rng.randint(10, 120)).split()
        for edits in (0, 0, 1, 3):
            for _ in range(edits):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate([*texts, "", None])), "doc_id int, text string")
    members, pairs = near_duplicates(table)
    sets = {r.doc_id: frozenset(r.s) for r in table.select("doc_id", spots(F.col("text")).alias("s")).collect()}
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    assert {r.doc_id: r.class_id for r in members.collect()} == {i: first[s] for i, s in sets.items()}
    expected = {(i, j) for s, i in first.items() for t, j in first.items() if i < j and len(s & t) >= 0.8 * len(s | t)}
    assert {(r.a, r.b) for r in pairs.collect()} == expected and expected


def slow_chains(text):
    words = [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    chains = Counter()
    for at, word in enumerate(words):
        after = [w for w in words[at + 1 :] if w not in CHAIN_ANCHORS][:2]
        if word in CHAIN_ANCHORS and len(after) == 2:
            chains[word, *after] += 1
    return chains


def test_chains_match_every_pair_compared(spark):
    rng = random.Random(8)
    words = ["The", "of", "and", "der", "house", "Été", "stone", "river", "x1", "cloud", "they"]
    texts = [None, "", "the", "the house", "house stone the", "the of house", "The house, the STONE; of river the"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(3, 60))]
        texts += [" ".join(base), "-".join(base).upper(), " ".join([*base, rng.choice(words), "stone"]), " ".join(base[1:])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members, pairs = near_duplicates(table, spots_of=chain_spots)
    names, chains = {}, {}
    for number, text in enumerate(texts):
        if found := slow_chains(text):
            key = frozenset(found.items())
            chains.setdefault(key, number)
            names[number] = chains[key]
    assert {r.doc_id: r.class_id for r in members.collect()} == names
    classes = [(number, Counter(dict(key))) for key, number in chains.items()]
    expected = {}
    for (a, x), (b, y) in itertools.combinations(sorted(classes, key=lambda c: c[0]), 2):
        alike = (x & y).total() / (x | y).total()
        if alike >= 0.8:
            expected[a, b] = alike
    assert expected and {(r.a, r.b): r.likeness for r in pairs.collect()} == expected
