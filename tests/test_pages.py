"""Captured-page parsing, truncation and result counts on hand-made pages."""

import datetime as dt
import gc
from decimal import Decimal

import pytest

from marktspur.functions.html import parse_page
from marktspur.operators.sightings import sightings_from_items

# A made-up result page with the three container variants.
SAMPLE = """<html><body><h1>26 - 50 von 8.120 Ergebnisse</h1>
<article class="aditem is-topad" data-adid="901">
  <div class="aditem-image"><img data-src="https://img.example.com/a.jpg"></div>
  <div class="aditem-main--top"><span>Sehr  freundlich</span></div>
  <h2><a href="/s-anzeige/rotes-sofa/901-1-2">Rotes Sofa</a></h2>
  <p class="aditem-main--middle--price">2.400,75 € VB</p>
  <div class="aditem-main--bottom--left">10115
     Mitte</div>
</article>
<article class="aditem"><h2><a href="/s-anzeige/lampe/902-1-2">Lampe</a></h2></article>
<article class="aditem" data-adid="903"><p class="aditem-detail-price">10 €</p></article>
<script>var x = "500 Ergebnisse";</script>
</body></html>"""

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
RAW = "run_id long, target_type string, target_id long, page_num int, url string, fetched_at timestamp, html string, error string"


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def page(run, ttype, target, num, html, error=None, seconds=0):
    return (run, ttype, target, num, f"https://www.markt.example/p{num}", T0 + dt.timedelta(seconds=seconds),
            html, error)


def test_a_parsed_page_is_freed_at_once():
    gc.collect()
    gc.disable()
    try:
        assert parse_page(SAMPLE, with_counts=True)["n_containers"] == 3
        assert gc.collect() == 0  # nothing was left for the collector
    finally:
        gc.enable()
