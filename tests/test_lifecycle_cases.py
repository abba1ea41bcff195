"""A hand-built run through the decision table: one listing per rule and edge."""

import datetime as dt
from decimal import Decimal

from marktspur.operators import lifecycle as L

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 2)
STATE = ("listing_id string, category_id long, title string, price decimal(10,2), location string, "
         "listing_url string, first_seen_at timestamp, last_seen_at timestamp, status string, last_position int, "
         "is_topad boolean, reposted_as_id string, thumbnail_url string, seller_rating string")
SIGHTINGS = ("run_id long, category_id long, page_num int, item_idx int, observed_at timestamp, listing_id string, "
             "title string, listing_url string, price_text string, price decimal(10,2), location string, "
             "is_topad boolean, thumbnail_url string, seller_rating string, rank int")


def row(lid, cat=1, title="x", price=Decimal("10.00"), loc="10115 Mitte", status="active", pos=None,
        topad=False, link=None, thumb=None):
    return (lid, cat, title, price, loc, f"u{lid}", T0, T0, status, pos, topad, link, thumb, None)


def test_decision_table(spark):
    # Made-up listings covering each rule of the decision table.
    state = spark.createDataFrame([
        row("A", pos=1, thumb="ta"), row("B", pos=123, thumb="tb"), row("C", pos=124, thumb="tc"),
        row("D", topad=True, thumb="t1"), row("E", pos=5, thumb="t1"),
        row("F", pos=6, title="Rotes Sofa", price=None, loc=None, thumb="t9"),
        row("G", pos=None, thumb="tg"), row("H", pos=7, thumb="t3"),
        row("I", status="reposted", link="A", pos=2, thumb="ti"), row("J", status="sold", pos=3),
        row("L", cat=2, pos=1, thumb="tl")], STATE)
    seen = [("N3", True, "t3", "Neu 3", Decimal("1.00"), "x"), ("N1", False, "t1", "Neu 1", Decimal("1.00"), "x"),
            ("N2", False, "t2", "ROTES SOFA", None, None), ("A", False, "ta", "x", Decimal("10.00"), "10115 Mitte"),
            ("I", False, "ti", "x", Decimal("10.00"), "10115 Mitte")]
    rank, rows = 0, []
    for idx, (lid, topad, thumb, title, price, loc) in enumerate(seen):
        rank += 0 if topad else 1
        rows.append((10, 1, 1, idx, T1, lid, title, f"u{lid}", None, price, loc, topad, thumb, None,
                     None if topad else rank))
    sightings = spark.createDataFrame(rows, SIGHTINGS)
    outcomes = spark.createDataFrame([(10, "category", 1, "C1", True, None), (10, "category", 2, "C2", False, "x")],
                                     "run_id long, target_type string, target_id long, target_name string, "
                                     "ok boolean, error string")
    cats = spark.createDataFrame([(1, "c1", "C1", "u", 5), (2, "c2", "C2", "u", 5)],
                                 "id long, category_code string, category_name string, category_url string, "
                                 "max_pages int")
    run = L.prepare_run(state, sightings, outcomes, cats, 10)
    assert {r.category_id: r.new_count for r in L.new_listing_counts(run).collect()} == {1: 2}
    verdicts = {r.listing_id: (r.status, r.reposted_as_id) for r in L.infer_lifecycle(run).collect()}
    assert verdicts == {
        "B": ("sold", None),            # 123 + 2 <= 125
        "C": ("pushed_out", None),      # 124 + 2 > 125
        "D": ("pushed_out", None),      # top ad: no repost check even with a matching image
        "E": ("reposted", "N1"),        # same thumbnail as a new listing
        "F": ("reposted", "N2"),        # no image match; title, price and location match
        "G": ("pushed_out", None),      # no position: depth + K > depth
        "H": ("reposted", "N3"),        # new top ads are repost candidates too
    }
    after = {r.listing_id: r for r in L.apply_category_run(run).collect()}
    assert after["A"].status == "active" and after["A"].last_position == 3
    assert after["I"].status == "active" and after["I"].reposted_as_id == "A"
    assert after["J"].status == "sold" and after["L"].status == "active"
    assert after["N3"].last_position is None and after["N2"].last_position == 2
    assert after["E"].last_seen_at == T0
