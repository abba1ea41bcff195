"""Rolling medians of keyword prices against plain Python over the same rows."""

import statistics
from decimal import ROUND_HALF_UP, Decimal

from marktspur.operators.snapshots import keyword_price_trends

ITEMS = "run_id long, keyword_id long, item_idx int, observed_at string, price_text string"
PAGES = "run_id long, target_type string, target_id long, page_num int, has_html boolean, items array<struct<price_text:string>>"


def median(values):
    return Decimal(statistics.median(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_medians_pool_the_last_runs(spark):
    prices = {run: [Decimal(run * 7 % 11 + k) + Decimal("0.25") for k in range(run % 4)] for run in range(1, 13)}
    rows = [(run, 5, k, "t", f"{p} €".replace(".", ",")) for run, ps in prices.items() if run < 12 for k, p in enumerate(ps)]
    rows += [(2, 5, 9, "t", None), rows[0], (4, 5, 0, "t", "VB")]
    prices[12] = [Decimal(3), Decimal(8)]  # this run exists as a parsed page only
    pages = [(12, "keyword", 5, 1, True, [("3 €",), ("8 €",), ("VB",)]), (2, "keyword", 5, 1, True, [("999 €",)]),
             (12, "category", 5, 1, True, [("1 €",)])]
    got = keyword_price_trends(spark.createDataFrame(rows, ITEMS), spark.createDataFrame(pages, PAGES),
                               spark.createDataFrame([(5, "sofa")], "id long, keyword string")).orderBy("run_id").collect()
    priced = [run for run in sorted(prices) if prices[run]]
    want = [(run, 5, "sofa", len(prices[run]), median(prices[run]),
             median([p for r in priced[max(0, i - 6):i + 1] for p in prices[r]])) for i, run in enumerate(priced)]
    assert [tuple(r) for r in got] == want
