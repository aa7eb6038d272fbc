"""Languages learned from short made-up texts, checked on texts that were held out."""

import random

from taxilake.llm.language import detect_languages, learn_languages

ENDINGS = {"aa": ["ing", "tion", "th"], "bb": ["eux", "ère", "ç"], "cc": ["ung", "lich", "ß"]}


def made_up(rng, language):
    words = ["".join(rng.choice("bdgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) + rng.choice(ENDINGS[language]) for _ in range(60)]
    return " ".join(words)


def test_held_out_texts_and_odd_ones(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, language := rng.choice(list(ENDINGS))), language, 0.0) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = learn_languages(table.where("doc_id < 300"))
    found = detect_languages(table.where("doc_id >= 300"), model).collect()
    assert len(found) == 100
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in found) >= 95
    assert all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 … 🙂 — 7"), (4, "é"), (5, "x" * 100_000), (6, "数据")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in detect_languages(odd, model).collect()} == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}
    nothing = learn_languages(table.limit(0))
    assert {r.lang_pred for r in detect_languages(odd, nothing).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, language := "cc" if i % 500 == 7 else "aa"), language) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(table, most_documents=60)
    unseen = spark.createDataFrame([(i, made_up(rng, "cc")) for i in range(30)], "doc_id long, text string")
    assert sum(r.lang_pred == "cc" for r in detect_languages(unseen, model).collect()) >= 27
