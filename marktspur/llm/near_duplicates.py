"""Find near-duplicate texts with ProbMinHash signatures, banding and exact verification.

A text is a set of shingles of five words.  Each shingle sends signature registers arrivals
of a Poisson process whose rate is its weight; a register keeps the shingle that arrived
first.  Two texts agree in a register with the probability Jaccard similarity of their
weighted sets.  All shingles weigh the same here, however often a text repeats them, so
registers estimate the very similarity that links are confirmed by.  Arrivals later than all
registers' first ones can't matter, so almost all shingles stop after their first.

Texts that agree in all registers of a band meet in a bucket.  The shingle sets of a bucket
are then laid side by side in blocks of bounded size, where one matrix product counts what
every two of them share.  A block returns only which components it joins, never its pairs.
A bucket of more than one block is dealt into blocks twice, in different ways, which joins up
most of a large group; what is still apart is then compared with the rest of its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktspur.llm.components import connected_components
from marktspur.llm.tables import broadcast_if_small, stored
from marktspur.llm.words import slices, split_words

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
BLOCK = 500  # texts that are compared with one another at once
BLOCK_SHINGLES = 4_000_000  # and their shingles
COLUMNS = 4096  # shingles in a matrix
SLICE = 1 << 20  # bytes of text whose shingles are in memory at once
GOLDEN, PRIME = np.uint64(0x9E3779B97F4A7C15), np.uint64(1_099_511_628_211)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, shingle hash, times it occurs), ordered by both, of a slice of texts.

    Case and punctuation don't count.  A text of fewer than five words is one shingle; one
    without words has none.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+", " ")
    offsets, codes, words = split_words(plain, separator=None)
    hashes = pd.util.hash_array(np.array(words.to_pylist(), dtype=object), categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    count = max(len(hashes) - SHINGLE_WORDS + 1, 0)
    rolling = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        rolling = rolling * PRIME + hashes[k:k + count]
    whole = owner[:count] == owner[SHINGLE_WORDS - 1:]
    owners, values = [owner[:count][whole]], [rolling[whole]]
    for i in np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < SHINGLE_WORDS)):
        value = np.uint64(0)
        for h in hashes[offsets[i]:offsets[i + 1]]:
            value = np.uint64((int(value) * int(PRIME) + int(h)) & 0xFFFFFFFFFFFFFFFF)
        owners.append(np.array([i]))
        values.append(np.array([value], np.uint64))
    owner, value = np.concatenate(owners), _mix(np.concatenate(values))
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])])[:len(owner)])
    return owner[first], value[first], np.diff(np.append(first, len(owner)))


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash registers (n x REGISTERS, uint32) of the weighted sets of ``n`` owners; 0 if empty."""
    earliest = np.full(n * REGISTERS, np.inf)
    register = np.zeros(n * REGISTERS, np.uint32)
    seed, time = element.copy(), np.zeros(len(element))
    while len(element):
        seed = _mix(seed + GOLDEN)
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / weight
        slot = owner * REGISTERS + (_mix(seed) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        register[slot[won]] = (element[won] >> np.uint64(32)).astype(np.uint32)
        latest = earliest.reshape(n, REGISTERS).max(axis=1)
        going = time < latest[owner]
        owner, element, weight, seed, time = owner[going], element[going], weight[going], seed[going], time[going]
    return register.reshape(n, REGISTERS)


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text_key and the bucket of each band, for each text with words."""
    salt = np.arange(BANDS, dtype=np.uint64) * GOLDEN
    for batch in batches:
        start = 0
        for some in slices(batch["text"], SLICE):
            owner, element, _ = shingles(some)
            register = signatures(owner, element, np.ones(len(element)), len(some))
            bucket = np.broadcast_to(salt, (len(some), BANDS)).copy()
            for k in range(ROWS):
                bucket = _mix(bucket * PRIME + register[:, k::ROWS])
            known = np.bincount(owner, minlength=len(some)) > 0
            keys = batch["text_key"].slice(start, len(some)).filter(pa.array(known))
            start += len(some)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bucket[known].view(np.int64).ravel()), BANDS)
            yield pa.RecordBatch.from_arrays([keys, lists.cast(pa.list_(pa.int64()))], ["text_key", "buckets"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for some in slices(batch["text"], SLICE):
            owner, element, _ = shingles(some)
            offsets = np.searchsorted(owner, np.arange(len(some) + 1))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array((element >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["text_key"].slice(start, len(some)), lists], ["text_key", "shingles"])
            start += len(some)


def shared_counts(member: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """How many shingles every two of ``n`` sets share, from all (member, shingle) pairs."""
    _, code, times = np.unique(shingle, return_inverse=True, return_counts=True)
    common = times[code] > 1
    member, code = member[common], (np.cumsum(times > 1) - 1)[code[common]]
    order = np.argsort(code, kind="stable")
    member, code = member[order], code[order]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int((times > 1).sum()), COLUMNS):
        here = slice(*np.searchsorted(code, [start, start + COLUMNS]))
        holds = np.zeros((n, COLUMNS if n > 16 else code[here][-1] - start + 1), np.float32)
        holds[member[here], code[here] - start] = 1
        shared += holds @ holds.T
    return shared


def _joined(block: pa.RecordBatch, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The components of a block that similar texts join, and for each the least one it is joined with."""
    names, component = np.unique(np.asarray(block["component"]), return_inverse=True)
    if len(names) < 2:
        return names[:0], names[:0]
    sizes = np.asarray(block["shingles"].value_lengths(), dtype=np.int64)
    shared = shared_counts(np.repeat(np.arange(len(sizes)), sizes), np.asarray(block["shingles"].flatten()), len(sizes))
    one, other = np.nonzero((shared >= similarity * (sizes[:, None] + sizes - shared)) & (component[:, None] != component))
    one, other = component[one], component[other]
    least = np.arange(len(names))
    while True:
        before = least.copy()
        np.minimum.at(least, one, before[other])
        least = least[least]
        if (least == before).all():
            moved = least != np.arange(len(names))
            return names[moved], names[least[moved]]


def _joined_components(similarity: float):
    """Task code: links (a, b) between components, from rows sorted by block (bucket, low, high)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, held = None, []

        def finished() -> tuple[np.ndarray, np.ndarray]:
            whole = held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            return _joined(whole, similarity)

        for batch in batches:
            if not len(batch):
                continue
            found = []
            names = np.stack([np.asarray(batch[c], dtype=np.int64) for c in ("bucket", "low", "high")], axis=1)
            edges = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), len(names)]
            for start, stop in zip(edges, edges[1:]):
                if held and tuple(names[start]) != name:
                    found.append(finished())
                    held = []
                name = tuple(names[start])
                held.append(batch.slice(start, stop - start))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side), pa.int64()) for side in zip(*found)], ["a", "b"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in finished()], ["a", "b"])

    return run


def near_duplicate_texts(texts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(text_key, component) of each text that has a near duplicate, from ``texts`` (text_key, text).

    Two texts are linked if the Jaccard similarity of their shingle sets is ``similarity`` or
    more.  At 0.8 a pair escapes all bands with a probability of 3 in 100,000, and more
    similar ones less often still.
    """
    member = stored(texts.mapInArrow(_bucketed, "text_key long, buckets array<long>").dropDuplicates(["text_key"])
                    .select("text_key", F.explode("buckets").alias("bucket")), "bands")
    # Texts that meet in several bands are compared once: buckets with the same members count as one.
    shared = (member.groupBy("bucket").agg(F.count("*").alias("size"), F.min("text_key").alias("first"),
                                           F.bit_xor(F.xxhash64("text_key")).alias("members"))
              .filter("size > 1").groupBy("size", "first", "members").agg(F.min("bucket").alias("bucket")))
    member = stored(member.join(stored(shared.select("bucket"), "buckets"), "bucket"), "members")

    # Shingle sets of the texts that met another one.
    wanted = broadcast_if_small(stored(member.select("text_key").distinct(), "met"))
    sets = stored(texts.join(wanted, "text_key", "left_semi").mapInArrow(_shingled, "text_key long, shingles array<int>")
                  .dropDuplicates(["text_key"]), "shingles")
    sizes = member.join(sets.select("text_key", F.size("shingles").alias("n")), "text_key")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    member = stored(member.join(sizes.groupBy("bucket").agg(parts.alias("parts")), "bucket"), "members")

    def joined(placed: DataFrame) -> DataFrame:
        """Links between the components of ``placed`` (text_key, component, bucket, low, high)."""
        blocks = (placed.join(sets, "text_key").select("bucket", "low", "high", "component", "shingles")
                  .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high"))
        return stored(blocks.mapInArrow(_joined_components(similarity), "a long, b long").distinct(), "links")

    def dealt(rows: DataFrame, turn: int) -> DataFrame:
        part = F.pmod(F.xxhash64("text_key", "bucket", F.lit(turn)), "parts").cast("int")
        return rows.withColumn("low", part).withColumn("high", part)

    links = joined(dealt(member.withColumn("component", F.col("text_key")), 0))
    found = connected_components(links)
    large = stored(member.filter("parts > 1"), "large-buckets")
    if large.isEmpty():
        return found.withColumnRenamed("node", "text_key")

    def placed() -> DataFrame:
        """Members of large buckets that hold several components, and whether theirs is the bucket's main one."""
        now = stored(large.join(found.withColumnRenamed("node", "text_key"), "text_key", "left")
                     .withColumn("component", F.coalesce("component", "text_key")), "placed")
        main = (now.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
                .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("size"),
                     F.max("n").alias("in_main")).filter("in_main < size"))
        return now.join(stored(main, "divided"), "bucket")

    links = links.union(joined(dealt(placed(), 1)))
    found = connected_components(links)
    # Members outside the main component fill the first parts and meet all parts; those of the
    # main one meet the first parts only.
    rest = F.ceil(F.col("parts") * (F.col("size") - F.col("in_main")) / F.col("size")).cast("int")
    last = placed().withColumn("rest", rest).withColumn("all", F.col("rest") + F.ceil(F.col("parts") * F.col("in_main") / F.col("size")).cast("int"))
    outside = F.col("component") != F.col("main")
    turn = F.xxhash64("text_key", "bucket", F.lit(2))
    last = (last.withColumn("part", F.when(outside, F.pmod(turn, "rest")).otherwise(F.col("rest") + F.pmod(turn, F.col("all") - F.col("rest"))).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(outside, F.col("all")).otherwise(F.col("rest")) - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    return connected_components(links.union(joined(last))).withColumnRenamed("node", "text_key")


def near_duplicate_classes(docs: DataFrame, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_key, class_id) per row of ``docs``.

    Rows with the same text or near-duplicate texts share a class, named by the text key of
    one of them.  A null text counts as empty; all texts without words but with the same
    characters form one class.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    found = near_duplicate_texts(keyed.select("text_key", "text"), similarity)
    return (keyed.select("doc_id", "text_key").join(found, "text_key", "left")
            .select("doc_id", "text_key", F.coalesce("component", "text_key").alias("class_id")))
