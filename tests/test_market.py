"""Market reports against DuckDB statements and plain Python over random listings."""

import datetime as dt
import os
import random
import statistics
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from marktspur.operators import market as M
from marktspur.operators import market_sql as SQL
from marktspur.plans import market_jobs as J
from tests.oracle import assert_same

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["sf0.01", "odd"])
def location(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", ["time_on_market_survival", "keyword_sell_through", "category_activity_by_day"])
def test_equals_sql(spark, location, name):
    assert assert_same(getattr(J, name)(spark, location), location, getattr(SQL, name.upper() + "_SQL")) > 0


@pytest.fixture(scope="module")
def offers():
    rng, rows = random.Random(8), []
    for i in range(600):  # made-up listings; one category ends with a sale, so its share reaches 0
        first = START + dt.timedelta(hours=rng.randint(0, 900))
        last = first + dt.timedelta(seconds=rng.choice([-5, 0, 7200, 719 * 3600, rng.randint(0, 40 * 86400)]))
        rows.append((str(i), rng.choice([1, 1, 1, 2]), rng.choice(["Altes Sofa", "Sofa blau", "Tisch"]), first, last,
                     rng.choice(["sold", "sold", "active", "pushed_out"]), rng.choice([None, Decimal(0), Decimal(rng.randint(1, 9999)) / 100])))
    return [*rows, ("last", 2, "Sofa", START, START + dt.timedelta(days=29, hours=22), "sold", Decimal("5.01"))]


def listings_of(spark, offers):
    return spark.createDataFrame(offers, "listing_id string, category_id long, title string, first_seen_at timestamp, "
                                         "last_seen_at timestamp, status string, price decimal(10,2)")


def is_sale(row):
    return row[5] == "sold" and dt.timedelta(hours=2) <= row[4] - row[3] < dt.timedelta(hours=719)


def test_survival_equals_plain_python(spark, offers):
    lives = [(r[1], (r[4] - r[3]).days, is_sale(r)) for r in offers if r[4] >= r[3] and (r[1] == 1 or is_sale(r))]
    got = {(r.category_id, r.days): r for r in M.time_on_market_survival(
        listings_of(spark, [r for r in offers if r[1] == 1 or is_sale(r)])).collect()}
    expected = 0
    for category in (1, 2):
        share = 1.0
        for day in range(31):
            at_risk = sum(c == category and d >= day for c, d, _ in lives)
            sold = sum(c == category and d == day and s for c, d, s in lives)
            if sold:
                share *= 1 - sold / at_risk
                row, expected = got[category, day], expected + 1
                assert (row.at_risk, row.sold) == (at_risk, sold) and row.unsold_share == pytest.approx(share)
    assert expected == len(got) and got[max(k for k in got if k[0] == 2)].unsold_share == 0


def test_medians_of_a_keyword_that_matches_most_titles(spark, offers):
    keywords = spark.createDataFrame([(1, "Sofa", True), (2, "sofa", True), (3, "Lampe", True), (4, "Tisch", False)],
                                     "id long, keyword string, active boolean")
    got = {r.keyword_id: r for r in M.keyword_sell_through(listings_of(spark, offers), keywords).collect()}
    matching = [r for r in offers if "Sofa" in r[2]]
    sales = [r for r in matching if is_sale(r)]
    cents = Decimal("0.01")
    hours = statistics.median(Decimal((r[4] - r[3]).total_seconds()) / 3600 for r in sales).quantize(cents, ROUND_HALF_UP)
    price = statistics.median(r[6] for r in sales if r[6] is not None).quantize(cents, ROUND_HALF_UP)
    for keyword in (1, 2):
        assert tuple(got[keyword])[2:] == (len(matching), len(sales), len(sales) / len(matching), hours, price)
    assert tuple(got[3])[2:] == (0, 0, None, None, None) and 4 not in got


def test_activity_equals_counting_each_day(spark, offers):
    categories = spark.createDataFrame([(1, "Möbel")], "id long, category_name string")
    standing, new, sold = Counter(), Counter(), Counter()
    for row in offers:
        if row[4] >= row[3]:
            first, last = row[3].date(), row[4].date()
            new[row[1], first] += 1
            sold[row[1], last] += is_sale(row)
            standing.update((row[1], first + dt.timedelta(n)) for n in range((last - first).days + 1))
    got = M.category_activity_by_day(listings_of(spark, offers), categories).collect()
    assert {(r.category_id, r.day): (r.new_listings, r.sold, r.on_site) for r in got} == {
        key: (new[key], sold[key], n) for key, n in standing.items()}
    assert {(r.category_id, r.category_name) for r in got} == {(1, "Möbel"), (2, None)}


def test_no_listings(spark, offers):
    none = listings_of(spark, offers).limit(0)
    assert M.time_on_market_survival(none).count() == 0
    assert M.category_activity_by_day(none, spark.createDataFrame([], "id long, category_name string")).count() == 0


def test_views_stay_open_to_sql(spark, location):
    published = {r.view_name: r for r in J.publish_report_views(spark, location).collect()}
    assert list(published) == list(J.REPORT_VIEWS)
    for name, report in J.REPORT_VIEWS.items():
        assert spark.sql(f"SELECT * FROM {name}").count() == published[name].row_count
        assert published[name].column_names == ", ".join(report(spark, location).columns)
