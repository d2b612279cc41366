"""Column expressions checked against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
import regex
from pyspark.sql import functions as F
from triagekit.functions import text as tx

# Made-up strings for the tests; none is real personal data.
SAMPLES = [
    "Héllo wörld a bc_d 12 x",
    "VPN drops - A / B test, ümlaut Ça va? 555-123-4567",
    "",
    "one",
    "\t padded \n",
    " nbsp ",
    "Contact jane.doe@example.test or Bob Smith",
    "x1 y22 z333 a_b",
    "tab\tsep\tarated 5551234567",
    "José Álvarez met Anna Lee",
]


def _py_terms(text: str) -> list[str]:
    toks = regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def _py_title(text: str) -> str:
    return text.title()


def test_terms_slug_strip_match_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "t string")
    rows = df.select(
        "t", tx.ngram_terms("t").alias("terms"), tx.slugify("t").alias("slug"),
        tx.strip_ws("t").alias("stripped"), tx.title_case("t").alias("title"),
    ).collect()
    for r in rows:
        assert r["terms"] == _py_terms(r["t"])
        assert r["stripped"] == r["t"].strip()
        assert r["title"] == _py_title(r["t"])


@pytest.mark.parametrize("text, slug", [("A / B", "a___b"), (" VPN drops! ", "vpn_drops"), ("Größe 2", "gr__e_2"), ("--", "")])
def test_slug(spark, text, slug):
    assert spark.range(1).select(tx.slugify(F.lit(text))).first()[0] == slug


def test_pii_patterns_match_python(spark):
    word = r"[\p{L}\p{N}_]"
    wb = rf"(?:(?<={word})(?!{word})|(?<!{word})(?={word}))"
    email = regex.compile(rf"{wb}[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{{2,}}{wb}", regex.I)
    phone = regex.compile(r"\d{3}\)?[\s.-]?\d{3}[\s.-]?\d{4}")
    name = regex.compile(rf"{wb}[A-Z][a-z]+(?:\s+[A-Z][a-z]+){{1,2}}{wb}")
    df = spark.createDataFrame([(s,) for s in SAMPLES + ["ten digits 0123456789", "USER@Mail.Example.ORG"]], "t string")
    rows = df.select("t", F.col("t").rlike(tx.EMAIL).alias("e"), F.col("t").rlike(tx.PHONE).alias("p"),
                     F.col("t").rlike(tx.NAME).alias("n")).collect()
    for r in rows:
        assert r["e"] == bool(email.search(r["t"])), r["t"]
        assert r["p"] == bool(phone.search(r["t"])), r["t"]
        assert r["n"] == bool(name.search(r["t"])), r["t"]


@pytest.mark.parametrize("value", [0.887449, 0.005, 0.12345, 1.0, 0.0, 0.999999, 0.00125, 0.123449999999])
def test_percent_display_rounds_half_up_on_printed_value(spark, value):
    got = spark.createDataFrame([(value,)], "v double").select(tx.percent_display("v")).first()[0]
    printed = Decimal("%.15g" % (value * 100))
    assert got == f"{printed.quantize(Decimal('0.01'), rounding=ROUND_HALF_UP)}%"


def test_score_percent_missing(spark):
    got = spark.createDataFrame([(None,)], "v double").select(tx.score_percent("v")).first()[0]
    assert got == "Not available"


def test_clean_category(spark):
    rows = [("['Network']",), ("",), (None,), ("Network",), (" ['x'] ",), ("['a', 'b']",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(tx.clean_category("c")).collect()]
    assert got == ["Network", "Not available", "Not available", "Network", " ['x'] ", "a', 'b"]


def test_utc_iso_ignores_session_zone(spark):
    ts = dt.datetime(2025, 3, 9, 2, 30, 1, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(tx.utc_iso("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2025-03-09T02:30:01.123456Z"


ARTICLE = (
    "# VPN drops / reconnects\n\n## Category\nNetwork\n\n## Subcategory\n\nVPN issue \n"
    "## Symptoms\nLine one\n### Detail\nstill symptoms\n## Likely Causes\n\n"
    "## Troubleshooting Steps\n1. Step\n## Symptoms\nsecond copy ignored\n"
)
