"""Encode text to SentencePiece ids and back, for BPE models with byte fallback.

The encoder does not replay merges over a text.  Every prefix of a word has exactly one
last token in its encoding, so one pass fills a table of those: an automaton lists the
pieces that end at a position, and the longest one that can stand beside the last token of
the prefix before it is the one.  Ids are then read off the table backwards.  Two tokens can
stand side by side if no merge across their boundary would have come before the merges that
built them.

Decoding is the library's own.
"""

from __future__ import annotations

import heapq
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marktspur.llm.tables import kept_by_workers
from marktspur.llm.words import int_lists, slices, split_words, spread

SPACE = "▁"
NEVER = float("inf")


class PieceCodec:
    """Tables of one model, and the words encoded so far."""

    def __init__(self, model: bytes, remembered_words: int = 100_000):
        self.model = model
        self.remembered_words = remembered_words
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {processor.unk_id(), *self.byte_ids} | {i for i in ids if processor.is_control(i) or processor.is_unused(i)}
        self.pieces = {i: processor.id_to_piece(i) for i in ids if i not in special}
        self.order = {piece: -processor.get_score(i) for i, piece in self.pieces.items()}
        self.ids = {piece: i for i, piece in self.pieces.items()}
        self.halves = {}  # of each piece that merging can build: its last merge
        for piece in list(self.ids):
            parts, last = self._merge(piece)
            if parts == [piece]:
                self.halves[piece] = last
        self._start()

    def _start(self) -> None:
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.beside: dict[tuple[str, str], bool] = {}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.automaton = ahocorasick.Automaton()
        for piece in self.halves:
            if SPACE not in piece[1:]:
                self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "older", "beside", "processor", "automaton")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Parts of ``text`` after all merges, best score first and leftmost among equals; the last merge."""
        parts, n, last = list(text), len(text), None
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (joined := parts[i] + parts[after[i]]) in self.order:
                heapq.heappush(heap, (self.order[joined], i, joined))

        for i in range(n):
            offer(i)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= n or parts[i] + parts[j] != joined:
                continue
            last = parts[i], parts[j]
            parts[i], parts[j] = joined, ""
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p], last

    def _can_stand_beside(self, left: str, right: str) -> bool:
        """Undo the merges at the boundary, latest first: did a merge across it ever have precedence?"""
        undone = (NEVER, 0)
        while True:
            if (self.order.get(left + right, NEVER), 1) < undone:
                return False
            left_half, right_half = self.halves.get(left), self.halves.get(right)
            if not left_half and not right_half:
                return True
            if left_half and (not right_half or self.order[left] > self.order[right]):
                undone, left = (self.order[left], 0), left_half[1]
            else:
                undone, right = (self.order[right], 2), right_half[0]

    def _by_prefix_table(self, word: str) -> list[str]:
        last: list[str] = [""] * (len(word) + 1)
        done = 0
        for at, (size, piece) in self.automaton.iter(word):  # longest first at each position
            if at < done:
                continue
            previous = last[at + 1 - size]
            if previous:  # else the word starts here, or a character that the model lacks stands before
                pair = previous, piece
                fits = self.beside.get(pair)
                if fits is None:
                    fits = self.beside[pair] = self._can_stand_beside(previous, piece)
                if not fits:
                    continue
            last[at + 1], done = piece, at + 1
        tokens, end = [], len(word)
        while end:
            token = last[end] or word[end - 1]  # no piece: a character that the model lacks
            tokens.append(token)
            end -= len(token)
        return tokens[::-1]

    def encode_word(self, word: str) -> bytes:
        """Ids of one word with its leading space marks, packed as int32."""
        found = self.words.get(word)
        if found is None and (found := self.older.get(word)) is not None:
            self.words[word] = found
        if found is None:
            # Runs of space marks have equal scores, so position decides; those are merged directly.
            tokens = self._merge(word)[0] if SPACE * 2 in word else self._by_prefix_table(word)
            ids = []
            for token in tokens:
                if token in self.ids:
                    ids.append(self.ids[token])
                else:
                    ids.extend(self.byte_ids[b] for b in token.encode())
            if len(self.words) >= self.remembered_words:  # keep the words of late, drop the others
                self.older, self.words = self.words, {}
            if len(self.beside) >= self.remembered_words:
                self.beside.clear()
            found = array("i", ids).tobytes()
            if len(word) <= 64:
                self.words[word] = found
        return found

    @staticmethod
    def _one_mark_a_word(text: str) -> str:
        """The same text for the encoder, where each single space starts a word and further ones are marks."""
        bare = text.lstrip(" " + SPACE)
        return SPACE * (len(text) - len(bare)) + re.sub(f"[ {SPACE}]+", lambda m: " " + SPACE * (len(m[0]) - 1), bare)

    def encode(self, texts: pa.Array) -> pa.Array:
        parts = []
        for some in slices(texts):
            odd = np.asarray(pc.match_substring_regex(some, f"^ |  |{SPACE}"), dtype=bool)
            if odd.any():
                some = pa.array([self._one_mark_a_word(t) if o else t for t, o in zip(some.to_pylist(), odd)], pa.string())
            offsets, codes, words = split_words(some)
            empty = np.asarray(pc.equal(some, ""), dtype=bool)
            values = [self.encode_word(SPACE + w) for w in words.to_pylist()] + [b""]
            codes[offsets[:-1][empty]] = len(values) - 1
            parts.append(spread(offsets, codes, values))
        return int_lists(parts)

    def decode(self, ids: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(ids), 500):
            some = pc.fill_null(ids.slice(start, 500), [])
            ends = np.cumsum(pc.list_value_length(some).to_numpy(zero_copy_only=False)).tolist()
            values = some.flatten().to_numpy().tolist()
            texts += self.processor.decode([values[a:b] for a, b in zip([0, *ends], ends)])
        return pa.array(texts, pa.string())


def piece_functions(spark: SparkSession, model_path: str):
    """(encode, decode): column functions text -> array<int> and array<int> -> text for one model file.

    A null or empty text has no ids, and no ids decode to an empty text.
    """
    with open(model_path, "rb") as file:
        codec = kept_by_workers(spark, PieceCodec(file.read()))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return codec().encode(texts)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec().decode(ids)

    return encode, decode


def round_trip(texts: Column, spark: SparkSession, model_path: str) -> Column:
    """struct<ids, text>: the ids of each text and what they decode to, both from one encoding."""
    with open(model_path, "rb") as file:
        codec = kept_by_workers(spark, PieceCodec(file.read()))

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def there_and_back(some: pa.Array) -> pa.Array:
        ids = codec().encode(some)
        return pa.StructArray.from_arrays([ids, codec().decode(ids)], ["ids", "text"])

    return there_and_back(texts)


def ids_digest(ids: Column) -> Column:
    """Lower-case hex SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
