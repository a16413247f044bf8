"""Column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripmart.functions import columns as C

SPACE = "[ \t\n\x0b\f\r]"
FORM = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?")


def expected_time(text):
    if text is None:
        return None
    m = FORM.fullmatch(re.sub(f"^{SPACE}+|{SPACE}+$", "", text))
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def near_times():
    two = st.integers(0, 99).map(lambda v: f"{v:02d}")
    date = st.tuples(st.integers(1990, 2040), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
    )
    clock = st.tuples(two, two, two).map(lambda t: ":".join(t))
    frac = st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=7).map(lambda f: "." + f))
    pad = st.sampled_from(["", " ", "  ", "\t", " \r"])
    return st.tuples(pad, date, st.sampled_from([" ", "T", "  ", "/"]), clock, frac, pad).map("".join)


TIMES = st.lists(
    st.one_of(near_times(), st.text(max_size=25), st.sampled_from(["", "N/A", "NULL", "--", "03/11/2022 14:05:09"]), st.none()),
    min_size=20,
    max_size=150,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TIMES)
def test_text_time_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(C.parse_trip_time("t").alias("p")).collect()]
    assert got == [expected_time(t) for t in texts]


def expected_band(v):
    if v is not None and v < 1:
        return "Very Short"
    for low, high, label in ((1, 3, "Short"), (3, 5, "Medium"), (5, 10, "Long")):
        if v is not None and low <= v < high:
            return label
    return "Very Long"


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.floats(allow_nan=True, allow_infinity=True), st.none(), st.sampled_from([1.0, 3.0, 5.0, 10.0, 0.999999])), min_size=20, max_size=200))
def test_distance_bands(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.c for r in df.select(C.distance_category("d").alias("c")).collect()]
    assert got == [expected_band(v) for v in values]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10**6, 10**7), st.integers(0, 999999), st.integers(0, 999999)), min_size=20, max_size=200))
def test_duration_rounding(spark, spans):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(microseconds=a), base + dt.timedelta(seconds=s, microseconds=b)) for s, a, b in spans]
    df = spark.createDataFrame(rows, "p timestamp, d timestamp")
    got = [r.m for r in df.select(C.trip_duration_minutes("p", "d").alias("m")).collect()]
    expected = [float(Decimal(repr(s / 60)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for s, _, _ in spans]
    assert got == expected
