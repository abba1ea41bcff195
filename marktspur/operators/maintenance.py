"""Dimension upkeep, cascading deletes, schema backfill and row validation.

The tracker's database enforced keys and foreign keys; Parquet does not, so the same
rules run here as jobs: deletes cascade by anti-joins, and ``validate_tables`` reports
every row that breaks a key, not-null, reference or length rule so it can be kept out of
downstream jobs.  State is always written as a new version, never in place.

New dimension ids continue after the current maximum in the order of the new keys.
That numbering is a window over the new keys only -- a dimension-sized set, not facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marktspur.operators.lifecycle import LISTING_COLUMNS
from marktspur.schemas import KEYS, LENGTHS, REFERENCES, ROW_IDS, TABLES

VALIDATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]


def _max_id(df: DataFrame) -> int:
    value = df.agg(F.max("id")).first()[0]
    return int(value or 0)


def _number_after(df: DataFrame, start: int, order_col: str) -> DataFrame:
    """Assign ids start + 1, start + 2, ... in ``order_col`` order (a dimension-sized set)."""
    return df.withColumn("id", (F.lit(start) + F.row_number().over(Window.orderBy(order_col))).cast("bigint"))


def upsert_categories(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Refresh categories by code: known codes keep their id and take the incoming name,
    URL and pages; new codes get ids after the current maximum, in code order; codes
    absent from the incoming list stay unchanged.  A code repeated in the incoming list
    takes its row with the greatest name."""
    latest = (incoming.groupBy("category_code")
              .agg(F.max(F.struct("category_name", "category_url", "max_pages")).alias("n"))
              .select("category_code", F.col("n.category_name").alias("in_name"),
                      F.col("n.category_url").alias("in_url"), F.col("n.max_pages").alias("in_pages")))
    merged = current.join(latest, "category_code", "full_outer")
    known = merged.where(F.col("id").isNotNull()).select(
        "id", "category_code",
        F.coalesce("in_name", "category_name").alias("category_name"),
        F.when(F.col("in_name").isNotNull(), F.col("in_url")).otherwise(F.col("category_url")).alias("category_url"),
        F.when(F.col("in_name").isNotNull(), F.col("in_pages")).otherwise(F.col("max_pages")).alias("max_pages"))
    new = _number_after(merged.where(F.col("id").isNull()).drop("id"), _max_id(current), "category_code").select(
        "id", "category_code", F.col("in_name").alias("category_name"), F.col("in_url").alias("category_url"),
        F.col("in_pages").alias("max_pages"))
    return known.unionByName(new)


def insert_missing_keywords(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add incoming keyword texts not present (exact comparison); existing rows keep
    their id and active flag.  ``incoming``: column ``keyword``."""
    fresh = (incoming.select("keyword").distinct()
             .join(current.select("keyword"), "keyword", "left_anti"))
    new = _number_after(fresh, _max_id(current), "keyword").select("id", "keyword", F.lit(True).alias("active"))
    return current.select("id", "keyword", "active").unionByName(new)


def replace_keywords(current: DataFrame, snapshots: DataFrame, incoming: DataFrame,
                     keep_history: bool = False) -> tuple[DataFrame, DataFrame]:
    """Replace the keyword list.  Returns (keywords with kept_snapshots, surviving
    snapshots).  Without ``keep_history`` all history goes, as the cascading delete of
    the whole list did; with it, texts already present keep their id and history."""
    texts = incoming.select("keyword").distinct()
    start = _max_id(current)
    if keep_history:
        kept = texts.join(current.select("id", "keyword"), "keyword")
        fresh = _number_after(texts.join(current.select("keyword"), "keyword", "left_anti"), start, "keyword")
        keywords = kept.select("id", "keyword").unionByName(fresh.select("id", "keyword"))
        surviving = snapshots.join(kept.select(F.col("id").alias("keyword_id")), "keyword_id", "left_semi")
    else:
        keywords = _number_after(texts, start, "keyword").select("id", "keyword")
        surviving = snapshots.where(F.lit(False))
    counts = surviving.groupBy(F.col("keyword_id").alias("id")).agg(F.count("*").alias("kept_snapshots"))
    result = (keywords.join(counts, "id", "left")
              .select("id", "keyword", F.lit(True).alias("active"),
                      F.coalesce(F.col("kept_snapshots"), F.lit(0)).cast("bigint").alias("kept_snapshots")))
    return result, surviving


def cascade_delete(tables: dict[str, DataFrame], category_ids: DataFrame,
                   keyword_ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete categories and keywords with everything that references them.

    ``category_ids`` / ``keyword_ids``: one column ``id``.  Returns the new tables and a
    report (table_name, rows_before, rows_after, links_cleared)."""
    cats = tables["categories"].join(category_ids, "id", "left_anti")
    cat_snaps = tables["category_snapshots"].join(
        category_ids.select(F.col("id").alias("category_id")), "category_id", "left_anti")
    kws = tables["search_keywords"].join(keyword_ids, "id", "left_anti")
    kw_snaps = tables["search_snapshots"].join(
        keyword_ids.select(F.col("id").alias("keyword_id")), "keyword_id", "left_anti")
    listings = tables["listings"]
    dropped = listings.join(category_ids.select(F.col("id").alias("category_id")), "category_id", "left_semi")
    kept = listings.join(dropped.select("listing_id"), "listing_id", "left_anti")
    gone = dropped.select(F.col("listing_id").alias("reposted_as_id"), F.lit(True).alias("_gone"))
    linked = F.col("reposted_as_id").isNotNull()  # most listings have no link and take no part in the join
    relinked = kept.where(linked).join(gone, "reposted_as_id", "left")
    new_listings = (relinked.withColumn("reposted_as_id", F.when(F.col("_gone").isNull(), F.col("reposted_as_id")))
                    .select(*LISTING_COLUMNS).unionByName(kept.where(~linked).select(*LISTING_COLUMNS)))
    cleared = relinked.where(F.col("_gone").isNotNull()).count()
    out = {"categories": cats, "category_snapshots": cat_snaps, "listings": new_listings,
           "search_keywords": kws, "search_snapshots": kw_snaps}
    spark = listings.sparkSession
    report = spark.createDataFrame(
        [(name, tables[name].count(), out[name].count(), cleared if name == "listings" else 0) for name in out],
        "table_name string, rows_before bigint, rows_after bigint, links_cleared bigint")
    return out, report


def backfill_listings(rows: DataFrame) -> DataFrame:
    """Bring listing rows to the current schema: missing columns get the defaults
    (status 'active', is_topad false, others NULL); present ones keep their values and
    only NULL status / is_topad are filled."""
    schema = TABLES["listings"]
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            col = F.col(field.name).cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        if field.name == "status":
            col = F.coalesce(col, F.lit("active"))
        elif field.name == "is_topad":
            col = F.coalesce(col, F.lit(False))
        cols.append(col.alias(field.name))
    return rows.select(*cols)


def _row_key(table: str) -> F.Column:
    if table in ROW_IDS:
        return F.concat_ws("/", *[F.col(c).cast("string") for c in ROW_IDS[table]])
    return F.col(KEYS[table][0]).cast("string")


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violation: duplicate_key, not_null, orphan or too_long.  A row that was stored
    twice is reported once."""
    parts = []
    for name, keys in KEYS.items():
        if name not in tables:
            continue
        for key in keys:
            parts.append(tables[name].where(F.col(key).isNotNull()).groupBy(key).count()
                         .where(F.col("count") > 1)
                         .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                                 F.lit(key).alias("column_name"), F.col(key).cast("string").alias("row_key")))
    for name, df in tables.items():
        required = [f.name for f in TABLES[name].fields if not f.nullable]
        if not required:
            continue
        flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
        parts.append(df.select(_row_key(name).alias("row_key"), F.explode(flags).alias("column_name"))
                     .where(F.col("column_name").isNotNull())
                     .select(F.lit(name).alias("table_name"), F.lit("not_null").alias("rule"),
                             "column_name", "row_key"))
    for name, lengths in LENGTHS.items():
        if name in tables:
            flags = F.array(*[F.when(F.char_length(c) > most, F.lit(c)) for c, most in lengths.items()])
            parts.append(tables[name].select(F.lit(name).alias("table_name"), F.lit("too_long").alias("rule"),
                                             F.explode(F.array_compact(flags)).alias("column_name"), _row_key(name).alias("row_key")))
    for child, column, parent, parent_column in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col(parent_column).alias("_parent")).distinct()
        parts.append(tables[child].where(F.col(column).isNotNull())
                     .join(keys, F.col(column) == F.col("_parent"), "left_anti")
                     .select(F.lit(child).alias("table_name"), F.lit("orphan").alias("rule"),
                             F.lit(column).alias("column_name"), _row_key(child).alias("row_key")))
    return reduce(DataFrame.unionByName, parts).distinct()


def without_violations(tables: dict[str, DataFrame], violations: DataFrame) -> dict[str, DataFrame]:
    """The tables without the rows that ``violations`` reports.

    A repeated key takes out the rows that share it, found by the column that the report
    names; a missing required value takes out its row even if that has no key.  A rule that
    nothing in a table breaks costs nothing there: a sound table stays a plain scan.
    """
    broken = {tuple(r) for r in violations.select("table_name", "rule", "column_name").distinct().collect()}
    out = {}
    for name, clean in tables.items():
        missing = [column for table, rule, column in broken if (table, rule) == (name, "not_null")]
        clean = clean.dropna(subset=missing) if missing else clean
        found = violations.where(F.col("table_name") == name)
        for key in KEYS.get(name, []):
            if (name, "duplicate_key", key) in broken:
                repeated = found.where((F.col("rule") == "duplicate_key") & (F.col("column_name") == key))
                clean = clean.join(repeated.select(F.col("row_key").alias("_bad")),
                                   F.col(key).cast("string") == F.col("_bad"), "left_anti")
        if any(table == name and rule in ("orphan", "too_long") for table, rule, _ in broken):
            single = found.where(F.col("rule").isin("orphan", "too_long")).select(F.col("row_key").alias("_bad"))
            clean = clean.join(single, _row_key(name) == F.col("_bad"), "left_anti")
        out[name] = clean
    return out
