"""Judge page addresses by rules, and otherwise by learned path templates.

Templates form a tree per host.  Level by level, a path segment stays literal only where
enough pages share it and its labelled pages differ statistically from those of its
siblings; all other segments (numbers, slugs, branches that behave alike) merge into a
wildcard.  A template whose labelled pages are mostly bad, after smoothing towards the
overall share of bad pages, is blocked.

All of it is DataFrame work on hosts and paths.  Each level's literal branches are a short
table (``min_pages`` bounds their number), so pages meet them in a join that Spark may
broadcast, and a host with a third of all pages is only ever counted with a map-side combine.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktspur.llm.tables import stored

STORED_LEVELS = 4  # after so many levels the pages are written, which keeps plans short


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if null or without ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as struct (rule, verdict), else null.

    A rule is (``host/path``, verdict).  It fits its host and all subdomains of it, if the
    address's path starts with the rule's.  ``rules`` is a short list kept in the plan.
    """
    choices = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        choices.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*choices, none)


def path_templates(pages: DataFrame, min_pages: int = 20, z: float = 2.0) -> DataFrame:
    """``pages`` (host, path, bad, any others) with the ``template`` of each page's path.

    ``bad`` is 1 or 0 for a labelled page, else null.  A segment stays literal if at least
    ``min_pages`` pages of its branch have it and the share of bad pages among its labelled
    ones lies ``z`` standard errors or more from the branch's.  Levels go on until no branch
    has enough pages to split; what lies deeper merges into one final wildcard, ``**``.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    pages = pages.withColumns({"segments": segments, "template": F.lit("")})
    for depth in count():
        segment = F.try_element_at("segments", F.lit(depth + 1))
        pages = pages.withColumn("segment", segment)
        branch = ["host", "template", "segment"]
        counts = (pages.filter(F.col("segment").isNotNull()).groupBy(*branch)
                  .agg(F.count("*").alias("n"), F.count("bad").alias("labelled"), F.sum("bad").alias("n_bad")))
        counts = stored(counts, "url-branches")
        whole = (counts.groupBy("host", "template")
                 .agg(F.sum("n").alias("all_pages"), F.sum("labelled").alias("all_labelled"), F.sum("n_bad").alias("all_bad")))
        if whole.filter(F.col("all_pages") >= min_pages).isEmpty():
            break
        share = F.col("all_bad") / F.col("all_labelled")
        error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / F.col("labelled"))
        literal = (counts.filter((F.col("n") >= min_pages) & (F.col("labelled") > 0))
                   .join(whole, ["host", "template"])
                   .filter(F.abs(F.col("n_bad") / F.col("labelled") - share) >= z * error)
                   .select(*branch, F.lit(True).alias("literal")))
        pages = (pages.join(stored(literal, "url-literals"), branch, "left")
                 .withColumn("template", F.when(F.col("segment").isNull(), F.col("template"))
                             .otherwise(F.concat("template", F.lit("/"),
                                                 F.when(F.col("literal"), F.col("segment")).otherwise("*"))))
                 .drop("literal"))
        if depth % STORED_LEVELS == STORED_LEVELS - 1:
            pages = stored(pages, "url-levels")
    deeper = F.size("segments") > depth
    return (pages.withColumn("template", F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))
            .drop("segments", "segment"))


def template_purity(pages: DataFrame, prior_weight: float = 10.0) -> DataFrame:
    """Share of bad pages per (host, template), smoothed towards the overall share.

    A template without labelled pages gets the overall share; with no labels at all, 0.
    """
    overall = pages.agg(F.coalesce(F.avg("bad"), F.lit(0.0)).alias("prior"))
    counts = (pages.groupBy("host", "template")
              .agg(F.count("*").alias("n_pages"), F.count("bad").alias("labelled"),
                   F.coalesce(F.sum("bad"), F.lit(0)).alias("n_bad")))
    return (counts.join(F.broadcast(overall))  # one row
            .withColumn("bad_share", (F.col("n_bad") + prior_weight * F.col("prior"))
                        / (F.col("labelled") + prior_weight))
            .drop("prior"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]],
               url: str = "url", max_bad_share: float = 0.5) -> DataFrame:
    """``pages`` (page_id and ``url``) judged: page_id, host, path, rule, verdict, template.

    ``labels`` has one row per labelled address: ``url`` and ``bad`` (0 or 1).  Rules come
    first; an address that none fits is blocked if its template's share of bad pages
    exceeds ``max_bad_share``.  Null and malformed addresses share one template with empty
    host and path.  Every row of ``pages`` gives one row, repeated ones included.
    """
    known = labels.groupBy(F.col("url").alias("address")).agg(F.max("bad").alias("bad"))
    host, path = host_and_path(F.col("address"))
    rows = (pages.select("page_id", F.col(url).alias("address")).join(known, "address", "left")
            .select("page_id", host.alias("host"), path.alias("path"), F.col("bad").cast("long").alias("bad")))
    rows = path_templates(stored(rows, "urls"))
    blocked = stored(template_purity(rows).filter(F.col("bad_share") > max_bad_share)
                     .select("host", "template", "bad_share"), "url-blocked")
    return (rows.join(blocked, ["host", "template"], "left")
            .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", F.when(F.col("bad_share").isNotNull(), "block").otherwise("allow"))
                    .alias("verdict"),
                    "template"))
