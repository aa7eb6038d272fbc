"""Token files read back against the tokenizers library."""

import os
import random
import struct

from tokenizers import Tokenizer
from tokenizers.models import BPE

from taxilake.llm import token_files
from taxilake.llm.token_files import as_array, read_token_files, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return [e.ids + [1] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def odd_texts():
    rng = random.Random(8)
    signs = ["Don't", "we'LL", "'tree", "a'b.c", "ΑΣ", "ΑΣ. Σ", "İstanbul", "éa", "x y", " ", "ﬁn", "Straße,", "12ab34", "<|endoftext|>", "日本語", "\x00", "́x", "á.", "≠", "🙂!", "\r\n", "\x85q", "﻿z"]
    texts = ["", " \n", "the " * 400_000, "x" * 5000]
    return texts + [rng.choice(["", " ", "\n", "\t"]).join(rng.choice(signs) for _ in range(rng.randint(1, 80))) for _ in range(400)]


def test_files_hold_the_librarys_ids(spark, scratch_dir):
    texts = dict(enumerate(odd_texts(), -7))
    rows = [(i, t or None if i % 2 else t, 1, "x") for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, start int, token_ids string").repartition(6)
    catalogue = write_token_files(table, VOCABULARY, f"{scratch_dir}/ids", end_id=1, file_bytes=4000)
    assert catalogue.count() > 4
    found = read_token_files(catalogue, f"{scratch_dir}/ids").withColumn("ids", as_array("token_ids")).orderBy("doc_id").collect()
    start = 0
    for row, doc_id, ids in zip(found, texts, plain_ids(list(texts.values())), strict=True):
        assert (row.doc_id, row.start, row.ids) == (doc_id, start, ids)
        assert bytes(row.token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        start += len(ids)
    some = read_token_files(catalogue, f"{scratch_dir}/ids", doc_ids=[-7, 200, 9999]).collect()
    assert {r.doc_id: (r.start, bytes(r.token_ids)) for r in some} == {r.doc_id: (r.start, bytes(r.token_ids)) for r in found if r.doc_id in (-7, 200)}


def test_missing_and_repeated_ids_and_no_documents(spark, scratch_dir):
    rows = [(None, "b"), (None, None), (3, "c d"), (3, "c d"), (1, "a")]
    catalogue = write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), VOCABULARY, f"{scratch_dir}/some", end_id=1)
    found = read_token_files(catalogue, f"{scratch_dir}/some").collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r.start)] == [None, None, 1, 3, 3]
    assert sorted(len(r.token_ids) // 4 for r in found) == [1, 2, 2, 3, 3]
    none = write_token_files(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, f"{scratch_dir}/none", end_id=1)
    assert read_token_files(none, f"{scratch_dir}/none").count() == 0


def test_words_of_latin_letters_take_the_short_way_to_the_same_ids():
    rng = random.Random(2)
    words = ["".join(rng.choice(token_files.LETTERS) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    short = token_files.LetterWords(Tokenizer.from_file(VOCABULARY))
    assert short.usable
    ids, ends = short.encode(words)
    assert [ids[a:b].tolist() + [1] for a, b in zip([0, *ends], ends)] == plain_ids(words)
    assert not token_files.LetterWords(Tokenizer(BPE())).usable  # nothing marks where its words end


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_WORDS", 50)
    monkeypatch.setattr(token_files, "WORDS_TOGETHER", 90)
    monkeypatch.setattr(token_files, "STRETCH", 1000)
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read(), 1)
    texts = odd_texts()
    assert [list(struct.unpack(f"<{len(p) // 2}H", p)) for p in encoder.encode(texts)] == plain_ids(texts)
