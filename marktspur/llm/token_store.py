"""Token ids of documents as ORC files, in document order.

ORC writes integers with run-length encoding, a row index for every few thousand rows and a
Bloom filter on document ids, so a reader can take stripes in parallel and skip those that
cannot hold the documents it looks for.  Each file holds a range of document ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marktspur.llm.tables import kept_by_workers, stored
from marktspur.llm.words import int_lists, slices, split_words, spread

SPACE = "Ġ"  # a space, in the alphabet of byte-level tokens
ORC_OPTIONS = {"orc.stripe.size": str(32 << 20), "orc.row.index.stride": "2000", "orc.create.index": "true",
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "compression": "zstd",
               "maxRecordsPerFile": "0"}  # places are counted per task, so a task must not start a second file


class WordEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such a tokenizer always cuts before a space between two words, so words with their
    leading space can be encoded apart.  Texts where white space runs into a space are
    encoded whole. 
    """

    def __init__(self, definition: str, remembered_words: int = 350_000):
        self.definition = definition
        self.remembered_words = remembered_words
        self._start()

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_word[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == SPACE]] = True

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "remembered_words": self.remembered_words}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.int32).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Ids of each word with its leading space, encoded as one text and cut where those spaces are."""
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, np.int32)
        cuts = [*np.flatnonzero(self.opens_word[ids]).tolist(), len(ids)]
        packed = ids.tobytes()
        return [packed[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if len(self.words) > self.remembered_words:  # keep the words of late, drop the others
            self.older, self.words = self.words, {}
        found = list(map(self.words.get, words))
        missing = [w for w, ids in zip(words, found) if ids is None]
        self.words.update((w, self.older[w]) for w in missing if w in self.older)
        new = [w for w in missing if w not in self.words]
        edged = [w for w in new if not w or w[0].isspace() or w[-1].isspace()]
        apart = set(edged)
        plain = [w for w in new if w not in apart]
        for start in range(0, len(plain), 500):
            some = plain[start:start + 500]
            self.words.update(zip(some, self._encode_together(some), strict=True))
        self.words.update(zip(edged, self._encode_all([" " + w for w in edged])))
        return [self.words[w] if ids is None else ids for w, ids in zip(words, found)]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """list<int32> of the ids of each text (null: empty), ``end_id`` after each."""
        parts = []
        for some in slices(texts):
            whole = pc.match_substring_regex(some, r"[\s\v\x1c-\x1f\x{85}\pZ] ")
            offsets, codes, words = split_words(pc.if_else(whole, "", some))
            heads = words.take(pa.array(codes[offsets[:-1]]))
            values = self._encode_words(words.to_pylist())
            values += self._encode_all(pc.if_else(whole, some, heads).to_pylist())
            codes[offsets[:-1]] = len(words) + np.arange(len(some))
            if end_id is not None:
                codes = np.insert(codes, offsets[1:], len(values))
                values.append(np.array([end_id], np.int32).tobytes())
                offsets = offsets + np.arange(len(offsets))
            parts.append(spread(offsets, codes, values))
        return int_lists(parts)


def write_token_store(docs: DataFrame, tokenizer_path: str, folder: str, text: str = "text",
                      end_id: int | None = 0, partitions: int | None = None) -> None:
    """Encode ``docs`` (doc_id and ``text``) and write ``folder`` as ORC files in doc_id order.

    Columns: doc_id, ids, n_tokens and first_in_file, the number of ids before the document
    in its file.  Texts are shuffled, not ids, which take more room.  Rows with the same
    doc_id are ordered by text; null ids come first.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = kept_by_workers(docs.sparkSession, WordEncoder(file.read()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ids = encoder().encode(batch["text"], end_id)
            sizes = np.asarray(pc.list_value_length(ids), dtype=np.int64)
            firsts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(sizes), pa.array(firsts, pa.int64())],
                                             ["doc_id", "ids", "n_tokens", "first_in_file"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(partitions, "doc_id") if partitions else rows.repartitionByRange("doc_id")
    (rows.sortWithinPartitions("doc_id", "text")
     .mapInArrow(encoded, "doc_id long, ids array<int>, n_tokens long, first_in_file long")
     .write.options(**ORC_OPTIONS).orc(folder))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, ids, n_tokens and ``start``: the number of ids of all documents before it.

    Only one row per file is put in a global order; it is summed from columns of numbers.
    """
    rows = (spark.read.schema("doc_id long, ids array<int>, n_tokens long, first_in_file long").orc(folder)
            .withColumn("file", F.col("_metadata.file_path")))
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first_doc"), F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy(F.col("first_doc").asc_nulls_first(), "size").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("file_start"))
    files = stored(files, "token-files")
    return (rows.join(files, "file")
            .select("doc_id", "ids", "n_tokens", (F.col("file_start") + F.col("first_in_file")).alias("start")))


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of the ids as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        offsets = lists.offsets.to_numpy() * 4
        data = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())

    return checksum(ids)
