"""Byte-level byte-pair encoding and decoding, worked out by recursive SQL inside each task.

A word starts as one row per byte.  Those rows join a table of merges, and the pair of lowest
rank (the leftmost, if several) becomes one row, again and again until no pair is left that the
vocabulary knows.  Decoding joins ids to their bytes and puts them together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from marktspur.llm.tables import kept_by_workers
from marktspur.llm.words import int_lists, slices, split_words, spread

# How texts are cut into words before merging; no merge crosses a cut.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG = 48  # bytes; longer words merge all their equal pairs in one step
WORDS_A_QUERY = 40_000
ROWS_A_QUERY = 4_000_000

# One merge per word and step.  w: word, p: place in it, t: token; key orders pairs by rank, then place.
MERGE_WORDS_SQL = """
WITH RECURSIVE step(w, p, t, key, final) AS (
  SELECT w, p, t, (rank::BIGINT << 32) + p, false
  FROM (SELECT w, p, t, lead(t) OVER (PARTITION BY w ORDER BY p) AS after FROM tokens)
  LEFT JOIN merges ON a = t AND b = after
  UNION ALL
  SELECT w, p, t, (rank::BIGINT << 32) + p, least IS NULL
  FROM (SELECT w, p, t, least, lead(t) OVER (PARTITION BY w ORDER BY p) AS after
        FROM (SELECT w, CASE WHEN p > least & 4294967295 THEN p - 1 ELSE p END AS p,
                     CASE WHEN key = least THEN least >> 32 ELSE t END::INTEGER AS t, least
              FROM step JOIN (SELECT w, min(key) AS least FROM step WHERE NOT final GROUP BY w) USING (w)
              WHERE NOT final AND (least IS NULL OR p <> (least & 4294967295) + 1)))
  LEFT JOIN merges ON a = t AND b = after)
SELECT w, t FROM step WHERE final ORDER BY w, p
"""

# The same result for long words.  A step merges every pair of the lowest rank, every second one where
# they overlap.  Only the leftmost is merged if its token could at once be part of an earlier merge.
# Stops after some steps, so that the rows of all steps fit in memory; the caller goes on from there.
MERGE_LONG_WORDS_SQL = """
WITH RECURSIVE step(turn, w, p, t, final) AS (
  SELECT 0, w, p, t, false FROM tokens
  UNION ALL
  SELECT turn + 1, w, p, CASE WHEN joins THEN rank ELSE t END, least IS NULL
  FROM (SELECT *, p - 1 - coalesce(max(CASE WHEN NOT joins THEN p END) OVER (
                 PARTITION BY w ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS joined_before
        FROM (SELECT *, coalesce(CASE WHEN alone THEN (rank::BIGINT << 32) + p = least
                                      ELSE rank = least >> 32 END, false) AS joins
              FROM (SELECT *, min((rank::BIGINT << 32) + p) OVER (PARTITION BY w) AS least
                    FROM (SELECT turn, w, t, row_number() OVER (PARTITION BY w ORDER BY p) - 1 AS p,
                                 lead(t) OVER (PARTITION BY w ORDER BY p) AS after
                          FROM step WHERE NOT final AND turn < $turns)
                    LEFT JOIN merges ON a = t AND b = after)))
  WHERE joined_before % 2 = 0)
SELECT w, t, final FROM step WHERE final OR turn = $turns ORDER BY w, p
"""

DECODE_SQL = """
SELECT d, string_agg(piece, '' ORDER BY p) AS text FROM tokens JOIN vocabulary USING (t) GROUP BY d ORDER BY d
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines "base64 rank"."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class BytePairCodec:
    """One vocabulary in a private in-memory database; remembers the ids of words of late."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORDS, remembered_words: int = 350_000):
        self.ranks, self.pattern, self.remembered_words = ranks, pattern, remembered_words
        self._start()

    def _start(self) -> None:
        ranks = self.ranks
        self.cut = regex.compile(self.pattern).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, rank = (np.array(column, np.int32) for column in zip(*merges))
        late = np.concatenate([left[rank < left], right[rank < right]])  # tokens that earlier ones contain
        self.database = duckdb.connect(config={"threads": 1})
        self._table("merges", a=left, b=right, rank=rank, alone=np.isin(rank, late))
        self._table("vocabulary", t=np.fromiter(ranks.values(), np.int32, len(ranks)),
                    piece=[token.decode("latin-1") for token in ranks])  # a character stands for a byte

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern, "remembered_words": self.remembered_words}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _table(self, name: str, **columns) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        w, p = places(np.fromiter(map(len, words), np.int64, len(words)))
        self._table("tokens", w=w, p=p, t=self.byte_ids[np.frombuffer(b"".join(words), np.uint8)])
        merged = self.database.execute(MERGE_WORDS_SQL).fetchnumpy()
        return cut_packed(merged["t"], np.bincount(merged["w"], minlength=len(words)))

    def _merge_long(self, word: bytes) -> bytes:
        tokens, final = self.byte_ids[np.frombuffer(word, np.uint8)], False
        while not final:
            self._table("tokens", w=np.zeros(len(tokens), np.int32), p=np.arange(len(tokens)), t=tokens)
            merged = self.database.execute(MERGE_LONG_WORDS_SQL, {"turns": 2 + ROWS_A_QUERY // len(tokens)}).fetchnumpy()
            tokens, final = np.asarray(merged["t"], np.int32), bool(merged["final"][0])
        return tokens.tobytes()

    def _learn(self, words: list[str]) -> None:
        """Add the ids of ``words``, packed as int32, to the known ones."""
        short, as_bytes = [], []
        for word in words:
            data = word.encode()
            if word in self.older:
                self.known[word] = self.older[word]
            elif data in self.ranks:
                self.known[word] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG:
                self.known[word] = self._merge_long(data)
            else:
                short.append(word)
                as_bytes.append(data)
        for start in range(0, len(short), WORDS_A_QUERY):
            stop = start + WORDS_A_QUERY
            self.known.update(zip(short[start:stop], self._merge_short(as_bytes[start:stop]), strict=True))

    def _encode_all(self, texts: list[str], keep: bool) -> list[bytes]:
        """Packed ids of each text; ``keep`` remembers them, as is done for single words."""
        if len(self.known) > self.remembered_words:  # keep the words of late, drop the others
            self.older, self.known = self.known, {}
        found = list(map(self.known.get, texts))
        new = [text for text, ids in zip(texts, found) if ids is None]
        cut = [self.cut(text) for text in new]
        self._learn(list({word for words in cut for word in words if word not in self.known}))
        known = self.known
        ids_of_new = [known[words[0]] if len(words) == 1 else b"".join([known[word] for word in words]) for words in cut]
        if keep:
            known.update(zip(new, ids_of_new))
        rest = iter(ids_of_new)
        return [next(rest) if ids is None else ids for ids in found]

    def encode(self, texts: pa.Array) -> pa.Array:
        """list<int32> of the ids of each text (null: empty).

        Between two words that a single space parts, the cut is before that space, so such pieces
        are encoded once for all texts of a slice.  Texts where white space runs into a space are cut whole.
        """
        parts = []
        for some in slices(texts):
            whole = pc.match_substring_regex(some, r"[\s\v\x1c-\x1f\x{85}\pZ] ")
            offsets, codes, pieces = split_words(pc.if_else(whole, "", some))
            heads = pieces.take(pa.array(codes[offsets[:-1]]))
            values = self._encode_all([" " + piece for piece in pieces.to_pylist()], keep=True)
            values += self._encode_all(pc.if_else(whole, some, heads).to_pylist(), keep=False)
            codes[offsets[:-1]] = len(pieces) + np.arange(len(some))
            parts.append(spread(offsets, codes, values))
        return int_lists(parts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for (null: none)."""
        texts = []
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        for start in range(0, len(ids), 500):
            some = ids.slice(start, 500)
            d, p = places(np.asarray(pc.list_value_length(some), np.int64))
            self._table("tokens", d=d, p=p, t=some.flatten())
            decoded = self.database.execute(DECODE_SQL).fetchnumpy()
            found = dict(zip(decoded["d"].tolist(), decoded["text"]))
            texts += [found.get(i, "").encode("latin-1") for i in range(len(some))]
        return pa.array(texts, pa.binary())


def places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of its group, and the place in it, for each member of consecutive groups."""
    groups = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    starts = np.cumsum(sizes) - sizes
    return groups, (np.arange(len(groups)) - starts[groups]).astype(np.int32)


def cut_packed(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    data, ends = np.asarray(values, np.int32).tobytes(), (np.cumsum(sizes) * 4).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def codec_for(spark: SparkSession, ranks_path: str) -> Callable[[], BytePairCodec]:
    """The codec of a file of ranks, for the functions below; each Python worker keeps one."""
    return kept_by_workers(spark, BytePairCodec(read_ranks(ranks_path)))


def encode_texts(docs: DataFrame, codec: Callable[[], BytePairCodec], text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with its ids in place of ``text``: binary, little-endian 32-bit integers, as token files hold them.

    ``decoded`` names one more column, of the bytes that those ids stand for.  Null and empty texts
    have no ids.  Other columns stay, but for those that carry the new names.
    """
    rows = docs.drop(*{ids, decoded or ids} - {text})
    names = [ids if name == text else name for name in rows.columns]
    fields = [StructField(name, BinaryType() if name == ids else field.dataType) for name, field in zip(names, rows.schema)]
    if decoded:
        fields.append(StructField(decoded, BinaryType()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for some in slices(batch.column(names.index(ids))):
                found = codec().encode(some)
                columns = [packed(found) if name == ids else column.slice(start, len(some)) for name, column in zip(names, batch.columns)]
                start += len(some)
                more = [codec().decode(found)] if decoded else []
                yield pa.RecordBatch.from_arrays(columns + more, names + [decoded] * len(more))

    return rows.mapInArrow(encoded, StructType(fields))


def packed(ids: pa.Array) -> pa.Array:
    """Each list of ids as bytes."""
    offsets = pa.array(np.asarray(ids.offsets) * 4, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets.buffers()[1], ids.values.buffers()[1]])


def decode_ids(ids: Column, codec: Callable[[], BytePairCodec]) -> Column:
    """The bytes that packed ``ids`` stand for; no bytes for null or no ids."""

    @F.arrow_udf("binary")
    def decode(some: pa.Array) -> pa.Array:
        lists = [np.frombuffer(data or b"", "<i4") for data in some.to_pylist()]
        return codec().decode(pa.array(lists, pa.list_(pa.int32())))

    return decode(ids)
