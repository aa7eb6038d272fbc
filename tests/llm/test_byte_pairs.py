"""Token ids against an independent encoder for the same ranks, and the way back to the text."""

import os
import random

import pytest
import tiktoken

from taxilake.llm.byte_pairs import decode, encode, read_ranks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_match_and_texts_return(spark, rank_file):
    rng = random.Random(1)
    signs = ["the", " the", "don't", "'s", "  ", "\n", "\n\n ", "\t", "\x1c", "\x85", " ", "É", "ß", "数据", "🙂", "é", "12", "½", "_", "!?", "-", "\x00", "naïve"]
    texts = [None, "", " ", "\n ", "a" * 30_000, "ab " * 20_000, " lead", "trail  ", "x  y", "x \n y"]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    expected = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(rank_file), special_tokens={})
    rows = {r.doc_id: r for r in decode(encode(table, rank_file, ["doc_id", "token_ids"]), rank_file).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].token_ids == expected.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(rows[i].decoded).decode() == (text or "")


def test_empty_table(spark, rank_file):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), rank_file).count() == 0
