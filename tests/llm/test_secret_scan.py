"""Secret spans against a plain search with the same forms. All credentials here are made up for the test."""

import random
import re
import string
import time

from pyspark.sql import functions as F

from taxilake.llm.secret_scan import KINDS, as_text, find_secrets, redact

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def slow_known(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_known_forms_match_plain_search(spark):
    rng = random.Random(7)
    bits = ["password", "Token", "secret=token:", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "abcde", "abcdef", "é🙂", "AKIA", "AKIAAKIA"]
    bits += ["0123456789abcdef", "DEADBEEF", "A1B2C3D4E5F6G7H8", "\n", "ſecret=abcdefg", "toKen=abcdefg", "x" * 30]
    texts = [None, "", "f" * 24, "f" * 23, "password=abcdef " * 300] + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 25))) for _ in range(500)]
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    rows = find_secrets(table).select("doc_id", "known_secrets", as_text(F.col("known_secrets")).alias("line")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = slow_known(texts[row.doc_id] or "")
        assert [tuple(s) for s in row.known_secrets] == expected, texts[row.doc_id]
        assert row.line == ",".join(f"{KINDS[r]}:{a}:{b}" for a, r, b in expected)


def test_random_strings_are_found_and_ordinary_ones_left(spark):
    rng = random.Random(11)
    signs = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choice(signs) for _ in range(40)) for _ in range(60)]
    plain = ["".join(rng.choice(["the", "and", "ing", "er", "on"]) for _ in range(12)) for _ in range(300)]
    texts = [f"see {k} here" for k in keys] + [f"see {w} here" for w in plain]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_secrets(table).withColumn("clean", redact(F.col("text"), F.col("secrets"))).orderBy("doc_id").collect()
    assert sum(r.clean == "see [SECRET] here" for r in found[: len(keys)]) >= 0.9 * len(keys)
    assert all(r.clean == r.text for r in found[len(keys) :])


def test_overlapping_spans_leave_one_mark(spark):
    table = spark.createDataFrame([("password=0123456789abcdef01234567 end",), (None,)], "text string")
    rows = find_secrets(table).select(redact(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert [r.t for r in rows] == ["[SECRET] end", None]
    assert find_secrets(table.limit(0)).count() == 0


def test_many_secrets_in_one_text_take_seconds(spark):
    rng = random.Random(3)
    hashes = [f"{rng.getrandbits(128):032x}" for _ in range(30_000)]
    text = "é " + "\n".join(hashes)
    table = spark.createDataFrame([(text,)], "text string")
    started = time.monotonic()
    row = find_secrets(table).select("secrets", redact(F.col("text"), F.col("secrets")).alias("clean")).first()
    assert time.monotonic() - started < 60
    assert [(s.start, s.end) for s in row.secrets] == [(2 + 33 * i, 34 + 33 * i) for i in range(len(hashes))]
    assert row.clean == "é " + "\n".join(["[SECRET]"] * len(hashes))
