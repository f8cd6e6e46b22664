"""Property tests: random text parses as the plain-Python statement of the rules says."""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.functions.parse import parse_date, parse_money, parse_quantity, parse_rate, parse_row_id

WS = " \t\r\n"


def py_money(text, limit):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < limit else None


def py_int(text, pattern, lo, hi):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(pattern, t):
        return None
    v = int(t)
    return v if lo <= v <= hi else None


def py_date(text):
    if text is None:
        return None
    t = text.strip(WS)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
    if m:
        y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
        if not m:
            return None
        mo, d, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        return datetime.date(y, mo, d) if y >= 1 else None
    except ValueError:
        return None


pieces = st.sampled_from(["0", "1", "9", "12", "99999999", "00", "-", "+", ".", ",", " ", "\t", "/", "2015",
                          "02", "29", "30", "13", "a", "e", "$", "(", ")", "5", "0.5", "1e3"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))
dates = st.one_of(
    st.builds(lambda y, m, d, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{pad}", st.integers(0, 2100), st.integers(0, 13),
              st.integers(0, 32), st.sampled_from(["", " ", "\t"])),
    st.builds(lambda y, m, d: f"{m}/{d}/{y:04d}", st.integers(0, 2100), st.integers(0, 13), st.integers(0, 32)),
    texts,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(texts, min_size=50, max_size=200))
def test_numbers_parse_as_stated(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", parse_money("t").alias("m"), parse_rate("t").alias("r"), parse_quantity("t").alias("q"),
                     parse_row_id("t").alias("i")).collect()
    for r in rows:
        assert r["m"] == py_money(r["t"], Decimal(10) ** 8)
        assert r["r"] == py_money(r["t"], Decimal(10))
        assert r["q"] == py_int(r["t"], r"[+-]?[0-9]+", -(2 ** 31), 2 ** 31 - 1)
        assert r["i"] == py_int(r["t"], r"[0-9]+", 0, 2 ** 63 - 1)


@SETTINGS
@given(values=st.lists(dates, min_size=50, max_size=200))
def test_dates_parse_as_stated(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for r in df.select("t", parse_date("t").alias("d")).collect():
        assert r["d"] == py_date(r["t"]), r["t"]


fields = st.lists(st.sampled_from(["a", ",", '"', " ", "\r", "b c", '""', ""]), max_size=8).map("".join)
