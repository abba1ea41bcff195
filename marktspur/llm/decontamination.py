"""Find documents that contain passages of a benchmark, word substitutions included.

Windows of words are hashed under fixed masks that ignore some positions, so a changed word
only spoils the hashes that look at it.  Documents and benchmark items whose hashes meet are
laid side by side where they met, and count as overlapping if enough words there agree.

Everything is DataFrame expressions and joins.  The first join only finds the documents worth
a closer look, which are few; positions and words are handled for those alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktspur.llm.tables import broadcast_if_small, stored

# In 7 to 13 words of which a fifth may differ, one of these always finds a place without a changed word.
MASKS = ("110111", "11001011", "11111", "111011")
SHORTEST = 7  # shorter items get masks of their own
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)"


def word_keys(text: Column) -> Column:
    """Hashes of the words of a text, without case and punctuation.

    In scripts that put no spaces between words, each character counts as a word.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(F.octet_length(text) == F.length(text), lower).otherwise(F.regexp_replace(lower, UNSPACED, " $1 "))
    words = F.filter(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seed_hashes(words: Column, mask: str) -> Column:
    """The hash under ``mask`` of each window of ``words``; none if they are fewer than it spans."""
    looked_at = [i for i, bit in enumerate(mask) if bit == "1"]
    starts = F.when(F.size(words) >= len(mask), F.sequence(F.lit(0), F.size(words) - len(mask)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.lit(mask), *(F.get(words, i + k) for k in looked_at)))
    return F.coalesce(hashes, F.array().cast("array<bigint>"))


def short_masks(size: int, least_agreement: float) -> list[str]:
    """Masks over all words of an item of ``size`` words, one for each choice of words that may differ."""
    differ = size - math.ceil(size * least_agreement - 1e-9)
    return ["".join("0" if i in gone else "1" for i in range(size)) for gone in combinations(range(size), differ)]


def _placed(rows: DataFrame, key: str, position: str, masks: Sequence[str]) -> DataFrame:
    """(seed, ``key``, ``position``) of every window of ``words`` under every mask."""
    placed = [rows.select(key, F.posexplode(seed_hashes(F.col("words"), mask)).alias(position, "seed")) for mask in masks]
    return reduce(DataFrame.union, placed)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 13,
                       least_agreement: float = 0.8) -> DataFrame:
    """(text_key, item_id, agreement) for each text of ``docs`` and benchmark item that overlap.

    They overlap if, somewhere along one alignment, at least ``least_agreement`` of ``window``
    consecutive words agree (of all words, for a shorter item).  Items of fewer than seven
    words get masks of their own length.  Null and empty texts overlap with nothing; repeated
    texts are looked at once.
    """
    items = stored(benchmark.filter("item_id IS NOT NULL").select("item_id", word_keys(F.col("text")).alias("words")), "items")
    sizes = items.select(F.size("words").alias("n")).filter(F.col("n").between(1, SHORTEST - 1)).distinct().collect()
    short = {row.n: short_masks(row.n, least_agreement) for row in sizes}
    masks = [*MASKS, *(mask for some in short.values() for mask in some)]
    seeds = _placed(items, "item_id", "item_at", MASKS)
    for n, some in short.items():
        seeds = seeds.union(_placed(items.filter(F.size("words") == n), "item_id", "item_at", some))
    seeds = stored(seeds.distinct(), "seeds")
    wanted = broadcast_if_small(stored(seeds.select("seed").distinct(), "seed-hashes"))
    keyed = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text")).filter("text IS NOT NULL")
    hashed = keyed.select("text_key", word_keys(F.col("text")).alias("words"))
    met = (hashed.select("text_key", F.explode(F.concat(*(seed_hashes(F.col("words"), mask) for mask in masks))).alias("seed"))
           .join(wanted, "seed", "left_semi").select("text_key").distinct())
    near = stored(keyed.join(broadcast_if_small(stored(met, "met")), "text_key", "left_semi").dropDuplicates(["text_key"])
                  .select("text_key", word_keys(F.col("text")).alias("words")), "near-benchmark")
    aligned = (_placed(near, "text_key", "text_at", masks).join(seeds, "seed")
               .select("text_key", "item_id", (F.col("text_at") - F.col("item_at")).alias("shift")).distinct())
    pairs = aligned.join(near, "text_key").join(items.withColumnRenamed("words", "item"), "item_id")
    length = F.least(F.size("item"), F.lit(window))
    agree = F.transform("item", lambda w, i: F.when(
        F.get("words", F.when(i + F.col("shift") >= 0, i + F.col("shift"))) == w, 1).otherwise(0))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("agree") - length + 1),
        lambda i: F.aggregate(F.slice("agree", i, length), F.lit(0), lambda total, x: total + x)))
    return (pairs.withColumn("agree", agree).withColumn("agreement", best / length)
            .filter(F.col("agreement") >= least_agreement)
            .groupBy("text_key", "item_id").agg(F.max("agreement").alias("agreement")))


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, item_id, agreement) for each document that overlaps with a benchmark item."""
    found = stored(benchmark_overlaps(docs, benchmark, text), "overlaps")
    return docs.select("doc_id", F.xxhash64(text).alias("text_key")).join(found, "text_key").drop("text_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text overlaps with a benchmark item; all columns stay."""
    found = stored(benchmark_overlaps(docs, benchmark, text).select("text_key").distinct(), "overlaps")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_key"))
    return rows.join(found, "text_key", "left_anti").select("row.*")
