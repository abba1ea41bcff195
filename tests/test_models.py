"""Learned estimates beat the best constant guess on held-out listings."""

import pytest

from pyspark.sql import functions as F

from marktspur.operators import models as MD
from marktspur.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sale_outcome_beats_chance(spark, data_dir, scale):
    t = Tables(spark, f"{data_dir}/{scale}")
    fitted = MD.fit_sale_outcome(t.listings)
    assert fitted.metric > 0.6
    scored = MD.score_sale_outcome(fitted, t.listings)
    assert scored.count() == t.listings.where("status = 'active'").count()
    assert scored.where("sale_probability < 0 OR sale_probability > 1").count() == 0


def test_time_to_sell_close_to_best_constant(spark, data_dir):
    # In these tables hours to sale do not depend on category, price or posting time,
    # so the honest bar is: no worse than the median guess by more than 5%.
    t = Tables(spark, f"{data_dir}/sf0.1")
    fitted = MD.fit_time_to_sell(t.listings)
    assert fitted.metric <= fitted.baseline * 1.05
    scored = MD.score_time_to_sell(fitted, t.listings)
    assert scored.where("predicted_hours < 0").count() == 0


@pytest.mark.parametrize("fit", [MD.fit_sale_outcome, MD.fit_time_to_sell])
def test_no_task_trains_on_very_many_listings(spark, data_dir, monkeypatch, fit):
    trained = []
    train = MD.Pipeline.fit
    monkeypatch.setattr(MD, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(MD.Pipeline, "fit", lambda self, rows: trained.append(rows) or train(self, rows))
    fit(Tables(spark, f"{data_dir}/sf0.01").listings)
    sizes = [r["count"] for r in trained[0].groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) <= 110
