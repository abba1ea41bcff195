"""Input order and partitioning do not change the sightings or the run outcomes."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marktspur.operators.lifecycle import prepare_run, infer_lifecycle
from marktspur.operators.sightings import sightings_from_items
from marktspur.sources.tables import Tables


def same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000), parts=st.integers(min_value=1, max_value=9))
def test_order_and_partitioning_do_not_matter(spark, data_dir, seed, parts):
    t = Tables(spark, f"{data_dir}/sf0.001")
    base = sightings_from_items(t.page_items)
    shuffled_items = t.page_items.orderBy(F.rand(seed)).repartition(parts)
    shuffled = sightings_from_items(shuffled_items)
    assert same(base, shuffled)
    run_id = t.page_items.agg(F.min("run_id")).first()[0]
    a = infer_lifecycle(prepare_run(t.listings, base, t.target_outcomes, t.categories, run_id))
    b = infer_lifecycle(prepare_run(t.listings.orderBy(F.rand(seed + 1)).repartition(parts), shuffled,
                                    t.target_outcomes, t.categories, run_id))
    assert same(a, b)


def test_copies_do_not_change_sightings(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    doubled = t.page_items.unionByName(t.page_items.where(F.col("page_num") == 1))
    assert same(sightings_from_items(t.page_items), sightings_from_items(doubled))
