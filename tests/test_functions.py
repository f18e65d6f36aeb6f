"""Scalar functions on hand-built values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from plantline.functions import (
    calendar_attributes,
    duration_minutes,
    is_planned_stop,
    product_code,
    product_label,
    scrap_rate,
    surrogate_key,
)


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame([(1, "a", None)], "i long, a string, b string")
    row = df.select(surrogate_key("i").alias("k1"), surrogate_key("a", "b").alias("k2")).first()
    assert row.k1 == "c4ca4238a0b923820dcc509a6f75849b"
    assert row.k2 == "0ae6123d3c5880f7dcd032e2411f563b"


def test_parse_product(spark):
    df = spark.createDataFrame([("[P1] - Gel",), ("Gel [P1]",), ("Gel",), ("[ ] - x",)], "p string")
    got = {r.p: (r.code, r.label) for r in df.select("p", product_code("p").alias("code"), product_label("p").alias("label")).collect()}
    assert got["[P1] - Gel"] == ("P1", "Gel")
    assert got["Gel [P1]"] == ("P1", "Gel [P1]")
    assert got["Gel"] == (None, "Gel")
    assert got["[ ] - x"][0] == ""


def test_planned_stop_keywords(spark):
    names = ["Planifié", "Non planifié", "Maintenance préventive", "Panne", "Changement de série", "Maintenance preventive"]
    df = spark.createDataFrame([(n,) for n in names], "t string")
    got = {r.t: r.p for r in df.select("t", is_planned_stop("t").alias("p")).collect()}
    assert got == {
        "Planifié": True,
        "Non planifié": True,
        "Maintenance préventive": False,
        "Panne": False,
        "Changement de série": True,
        "Maintenance preventive": True,
    }


def test_calendar_attributes_iso_year(spark):
    df = spark.createDataFrame([(dt.date(2027, 1, 1),)], "d date")
    r = df.select(*calendar_attributes("d")).first()
    assert (r.temps_key, r.annee, r.mois, r.semaine, r.jour_semaine_num) == (20270101, 2026, 1, 53, 5)
    assert r.nom_mois == "January  " and r.jour_semaine_nom == "Friday   " and r.est_weekend is False


def test_scrap_rate_half_up_and_guards(spark):
    df = spark.createDataFrame([(1, 800), (0, 0), (1, None), (None, 5), (1, 8), (-1, 8)], "s int, p int")
    got = [r.x for r in df.select(scrap_rate("s", "p").alias("x")).collect()]
    assert got == [Decimal("0.13"), None, None, None, Decimal("12.50"), Decimal("-12.50")]


def test_duration_minutes(spark):
    a, b = dt.datetime(2026, 1, 1, 8, 0), dt.datetime(2026, 1, 1, 9, 30, 30)
    df = spark.createDataFrame([(a, b), (b, a), (a, None)], "a timestamp_ntz, b timestamp_ntz")
    got = [r.m for r in df.select(duration_minutes("a", "b").alias("m")).collect()]
    assert got == [90.5, -90.5, None]
