"""Token codecs against their libraries, and archives that are damaged on purpose."""

import gzip
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marktspur.llm import token_store, warc
from marktspur.llm.piece_codec import PieceCodec
from marktspur.session import scratch_path

ODD = ["", " ", "  ", " a", "a ", "a  b   c", "\n x", "▁", "a▁b", "x▁ y", "日本 梦 𝔘 🎉", "<s> <0x41>", "the" * 3000, " " * 50]


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def random_texts(n=3000):
    rng = random.Random(4)
    return ["".join(rng.choices("aetnshio   \n\t▁réü1,.'漢😀", k=rng.randint(1, 50))) for _ in range(n)]


def test_piece_codec_equals_the_library(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD + random_texts()
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [library.decode(i) for i in library.encode(texts)]
    assert codec.encode(pa.array([None], pa.string())).to_pylist() == [[]]


def test_word_encoder_equals_the_library(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_store.WordEncoder(file.read(), remembered_words=100)
    texts = ODD + random_texts()
    expected = [e.ids + [0] for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(pa.array(texts), end_id=0).to_pylist() == expected


def test_token_store_places_documents(spark, tokenizers_dir):
    rows = [(5, "five"), (1, "one two"), (3, None), (3, "again"), (None, "no id"), (9, "")]
    docs, folder = spark.createDataFrame(rows, "doc_id long, text string"), scratch_path(spark, "tokens")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)  # must not cut a task's file in two
    token_store.write_token_store(docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), folder, partitions=2)
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    got = sorted(token_store.read_token_store(spark, folder).withColumn("crc", token_store.ids_crc32("ids")).collect(),
                 key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 3, 3, 5, 9]
    start = 0
    for row in got:
        assert (row.start, row.n_tokens, row.ids[-1]) == (start, len(row.ids), 0)
        assert row.crc == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        start += len(row.ids)


def records(n):
    return [warc.warc_record(i, f"http://h/{i}", f"<p>{i}</p>" * 20, "", 0, None) for i in range(n)]


def test_salvage_skips_damaged_members_and_logs_the_gap():
    # Deliberately corrupted archive, made up for the test.
    members = [gzip.compress(r) for r in records(6)]
    sound = b"".join(members)
    assert [r["record_id"] for r in warc.salvage(sound)] == [f"<urn:page:{i}>" for i in range(6)]
    broken = bytearray(sound)
    at = len(members[0]) + len(members[1])
    broken[at + 40] ^= 0xFF
    found = list(warc.salvage(bytes(broken)))
    assert [r.get("record_id") for r in found] == ["<urn:page:0>", "<urn:page:1>", None, "<urn:page:3>", "<urn:page:4>", "<urn:page:5>"]
    assert (found[2]["position"], found[2]["gap_bytes"], found[2]["problem"]) == (at, len(members[2]), "broken member")
    cut = list(warc.salvage(sound[:-10]))
    assert cut[-1]["gap_bytes"] == len(members[5]) - 10 and len(cut) == 6


def test_salvage_of_plain_archives():
    # Deliberately corrupted archive, made up for the test.
    plain = records(4)
    data = plain[0] + plain[1].replace(b"<p>1", b"<p>X") + b"noise" + plain[2] + plain[3]
    found = list(warc.salvage(data))
    assert [r.get("record_id") for r in found] == ["<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>"]
    assert found[1]["problem"] == "block digest differs" and found[1]["gap_bytes"] == len(plain[1]) + 5
    assert list(warc.salvage(b"")) == []


def test_archives_round_trip(spark):
    long = "ü" * 100
    rows = [(4, "http://a b", long), (2, None, long), (7, "u", long), (1, "u", "short"), (3, "u", "short"), (5, "u", None),
            (None, "u", long), (8, "u", "WARC/1.1\r\n\r\n" * 30)]
    planned = warc.plan_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    folder = scratch_path(spark, "warc")
    warc.write_archives(planned, folder)
    got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(rows) and all(r.problem is None for r in got.values())
    assert {i: got[f"<urn:page:{i}>"].refers_to for i in (2, 4, 7, 1, 3)} == {
        2: None, 4: "<urn:page:2>", 7: "<urn:page:2>", 1: None, 3: None}
    assert bytes(got["<urn:page:2>"].payload).decode() == long and got["<urn:page:4>"].payload_bytes == 200
    assert got["<urn:page:4>"].payload_digest == got["<urn:page:2>"].payload_digest
    assert bytes(got["<urn:page:5>"].payload) == b""


def test_large_archives_are_read_in_proportion_to_their_size():
    html = np.random.default_rng(8).bytes(6000).hex()
    row = {"page_id": 1, "url": "http://a/", "html": html, "payload_digest": "", "payload_bytes": 12000, "refers_to": None}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(warc.warc_record(**row)) + packer.flush()
    seconds = []
    for copies in (1000, 8000):
        start = time.process_time()
        assert sum(1 for _ in warc.salvage(member * copies)) == copies
        seconds.append(time.process_time() - start)
    assert seconds[1] < 20 * seconds[0]
