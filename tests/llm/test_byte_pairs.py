"""Byte-pair ids by recursive SQL against the library that the vocabulary belongs to."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from marktspur.llm import byte_pairs as B

ODD = ["", " ", "  ", " a", "a ", "a  b   c", "\n x", "x \n\n y", "it's we'll 'tis", "日本 梦 𝔘 🎉", "a  b", "\x1c x", "\x85 y\xa0z",
       "<|endoftext|>", "the" * 400, "a" * 3001, "-" * 777 + "=" * 64, " " * 500, "日本語" * 60]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("own", pat_str=B.WORDS, mergeable_ranks=B.read_ranks(ranks_path), special_tokens={})


def test_ids_equal_the_library(ranks_path, library):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("aetnshio   \n\tréü1,.'漢😀", k=rng.randint(1, 60))) for _ in range(3000)]
    codec = B.BytePairCodec(B.read_ranks(ranks_path), remembered_words=200)
    for some in (texts, texts[::-1]):
        ids = codec.encode(pa.array(some))
        assert ids.to_pylist() == [library.encode_ordinary(text) for text in some]
        assert codec.decode(ids).to_pylist() == [text.encode() for text in some]
    assert codec.encode(pa.array([None, "a"], pa.string())).to_pylist() == [[], library.encode_ordinary("a")]


def test_documents_with_odd_columns(spark, ranks_path, library):
    docs = spark.createDataFrame([(1, "one two", "x", 5), (1, "one two", "x", 5), (None, None, None, None), (2, "", "y", 6)],
                                 "doc_id long, text string, ids string, value int")
    codec = B.codec_for(spark, ranks_path)
    encoded = B.encode_texts(docs, codec, decoded="value")
    assert encoded.columns == ["doc_id", "ids", "value"]
    got = encoded.withColumn("back", B.decode_ids(encoded["ids"], codec)).collect()
    ids = np.array(library.encode_ordinary("one two"), "<u4").tobytes()
    assert sorted((r.doc_id or 0, bytes(r.ids), bytes(r.value)) for r in got) == [
        (0, b"", b""), (1, ids, b"one two"), (1, ids, b"one two"), (2, b"", b"")]
    assert all(r.back == r.value for r in got)
    assert B.encode_texts(docs.limit(0), codec).count() == 0
