from __future__ import annotations

import os
import random
import tracemalloc

import pyarrow as pa
from samples import documents, texts
from tokenizers import Tokenizer as Reference

from shoplane.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    rng = random.Random(5)
    letters = "aeinrst  \n\t'ÄßéñçŁжя漢字\u0301\u00a0\u2003\u200d🙂👍🏽0123½²①!?.,<|>\r\x00\x85\ufeff\U0001e900ʼ"
    random_texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 60))) for _ in range(600)]
    return [*random_texts, "a<|endoftext|>b <|endoftext|>", "<|endoftext", "I'll we've 'S don't", "ab" * 60_000, "=" * 5_000, " " * 999, "thethethe" * 99]


def test_ids_and_text_equal_those_of_the_tokenizers_library(spark):
    reference = Reference.from_file(PATH)
    known = bpe.Tokenizer(spark, PATH)
    found = [*texts(), *odd_texts()]
    encoded = documents(spark, found).select("doc_id", known.encode("text").alias("ids"))
    for doc, ids, text in encoded.select("doc_id", "ids", known.decode("ids")).collect():
        want = reference.encode(found[doc] or "", add_special_tokens=False).ids
        assert ids == want, found[doc][:80]
        assert text == reference.decode(want, skip_special_tokens=False) == (found[doc] or "")


def test_ids_that_are_no_text_decode_as_in_the_library(spark):
    reference, known = Reference.from_file(PATH), bpe.Tokenizer(spark, PATH)
    rng = random.Random(6)
    ids = [[rng.randrange(50257) for _ in range(rng.randrange(9))] for _ in range(200)]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "n int, ids array<int>")
    for n, text in rows.select("n", known.decode("ids")).collect():
        assert text == reference.decode(ids[n], skip_special_tokens=False)


def test_decoding_a_batch_takes_little_more_than_its_text():
    ids = pa.array([list(range(1000, 2000))] * 2000, pa.list_(pa.int32()))
    decode = bpe.text_decoder(open(PATH, encoding="utf-8").read())
    tracemalloc.start()
    text = decode(ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) == 2000 and peak < 4 * text.nbytes
