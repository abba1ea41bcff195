"""German price texts and the amounts they stand for."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marktspur.functions.text import parse_price

AMOUNTS = {
    "2.400,75 € VB": "2400.75", "50,- €": "50.00", "12.5": "12.50", "40 € 60 €": "40.00", "1.250 €": "1250.00",
    "1.234.567": "1234567.00", "80 € VB": "80.00", "0,5": "0.50", "7": "7.00", "1.2": "1.20", "3,005": "3.01",
    "99999999": "99999999.00", "Zu verschenken": "0.00", "ZU VERSCHENKEN 5 €": "0.00", "Tausch 15 €": "15.00",
}
WITHOUT = [None, "", "VB", " vb ", "80 €, tausche auch", "Tauschen", "ca. 50 €", ".", ",", "1,2,3", "1.2.34", "Preis", "100000000"]


@pytest.mark.parametrize("cases", [AMOUNTS, dict.fromkeys(WITHOUT)], ids=["amounts", "no amount"])
def test_price_texts(spark, cases):
    df = spark.createDataFrame([(text,) for text in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_price(F.col("t")).alias("p")).collect()}
    assert got == {text: amount and Decimal(amount) for text, amount in cases.items()}
