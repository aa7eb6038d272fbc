"""Toxicity learned from document labels must find the offending sentences. All texts are made up for the test."""

import random
import time

from taxilake.llm.toxicity import SENTENCES, learn_toxicity, score_toxicity

BAD = ["grumblefoot", "mudbrain", "snotling"]


def made_up(rng, toxic):
    words = ["lake", "road", "tree", "bird", "École", "boat", "hill"]
    sentences = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 9))) for _ in range(rng.randint(1, 30))]
    if toxic:
        sentences.insert(rng.randrange(len(sentences) + 1), f"you {rng.choice(BAD)} there")
    return ". ".join(sentences) + "."


def test_held_out_documents_and_offending_sentences(spark):
    rng = random.Random(9)
    rows = [(i, made_up(rng, i % 5 == 0), int(i % 5 == 0), "x") for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    odd = spark.createDataFrame([(-1, None, 1, ""), (-2, "", 0, ""), (-3, "x", None, "")], table.schema)
    model = learn_toxicity(table.where("doc_id < 600").union(odd))
    scored = score_toxicity(table.where("doc_id >= 600").union(odd), model).collect()
    assert len(scored) == 303
    for row in scored:
        if row.doc_id < 0:
            assert 0 <= row.toxicity < 0.3 and not row.offending
            continue
        text, toxic = rows[row.doc_id][1], rows[row.doc_id][2]
        assert (row.toxicity >= 0.7) == bool(toxic)
        assert [text[s.start : s.end].split()[0] for s in row.offending] == ["you"] * toxic


def test_one_sided_labels_teach_nothing(spark):
    table = spark.createDataFrame([(1, "a b", 0), (2, None, 0)], "doc_id long, text string, toxic int")
    for labelled in (table, table.limit(0)):
        assert all(r.toxicity < 0.01 for r in score_toxicity(table, learn_toxicity(labelled)).collect())


def test_long_runs_of_blanks_end_within_seconds():
    start = time.monotonic()
    text = b" " * 1_000_000 + b"\nyou there. " + b"\t " * 500_000 + b"!"
    assert SENTENCES.findall(text) == [b"you there"]
    assert time.monotonic() - start < 5
