"""Each stage must judge rows that share an id, or have none, by their own text. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

rng = random.Random(11)
PLAIN, COPIED, OTHER, ITEM = (" ".join(rng.choice("bcdfgh") + rng.choice("aeiou") + str(rng.randrange(900)) for _ in range(60)) for _ in range(4))
LEAKING = "before it " + ITEM + " after it"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def tables(spark, scratch_dir):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(5, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return str(scratch_dir)


def after(spark, tables, stage, rows):
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], COLUMNS).repartition(3)
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, tables).collect()), key=str)


def test_one_row_of_each_near_duplicate_group_stays(spark, tables):
    rows = [(None, PLAIN), (3, COPIED), (3, COPIED), (3, OTHER), (4, OTHER), (None, ITEM), (None, ITEM)]
    assert after(spark, tables, pipeline.drop_near_duplicates, rows) == sorted([(None, PLAIN), (3, COPIED), (3, OTHER), (None, ITEM)], key=str)


def test_only_leaking_rows_go(spark, tables):
    rows = [(None, LEAKING), (None, PLAIN), (3, LEAKING), (3, OTHER), (4, COPIED)]
    assert after(spark, tables, pipeline.drop_leaks, rows) == sorted([(None, PLAIN), (3, OTHER), (4, COPIED)], key=str)


@pytest.mark.parametrize("stage", [pipeline.drop_toxic, pipeline.redact_secrets])
def test_clean_rows_pass_the_other_filters(spark, tables, stage):
    rows = [(None, "a plain text"), (None, "another one"), (5, "a plain text"), (5, "a plain text")]
    assert after(spark, tables, stage, rows) == sorted(rows, key=str)


def test_every_row_is_encoded(spark, tables):
    docs = spark.createDataFrame([(i, "a plain text", "en", "web", 12) for i in (None, None, 5, 5)], COLUMNS)
    found = pipeline.encode_tokens(spark, docs, tables).collect()
    assert sorted((r.doc_id for r in found), key=str) == [5, 5, None, None] and all(r.token_ids for r in found)
