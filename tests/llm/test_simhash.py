"""SimHash groups against a pairwise comparison of all fingerprints."""

import random

import xxhash

from taxilake.llm.simhash import fingerprint, near_duplicates


def slow_fingerprint(text):
    words = text.translate({c: c + 32 for c in range(65, 91)})
    for blank in "\t\n\r\x0b\x0c":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if bin(prints[i] ^ prints[j]).count("1") <= distance and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_groups_match_pairwise_comparison(spark):
    rng = random.Random(3)
    words = ["oak", "Elm", "ÄRM", "fir", "ash", "yew", "box", "nut"]
    texts = [None, "", " \n\t", "oak", "OAK", "oak elm", "a b c\x85d"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(4, 400))]
        texts += [" ".join(base), "\n".join(base)]
        for _ in range(3):
            base = list(base)
            base[rng.randrange(len(base))] = "new"
            texts.append(" ".join(base))
    rows = [(i * 3 - 40, t, i, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, simhash int, component_id string")
    expected = {i: slow_fingerprint(t or "") for i, t, *_ in rows}
    groups = slow_groups(expected, 4)
    assert len(set(groups.values())) < len(set(expected.values()))
    found = near_duplicates(table, 4, 4).collect()
    assert sorted((r.doc_id, r.simhash % 2**64, r.component_id) for r in found) == sorted(
        (i, expected[i], groups[i]) for i in expected
    )


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 4, 4).count() == 0
    twice = spark.createDataFrame([(5, "a b"), (5, "a b")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(twice, 4, 4).collect()] == [5, 5]


def test_short_text_is_one_shingle():
    assert fingerprint(b"a b", 4) % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)
