import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docflat.functions import (
    age_years,
    epoch_millis_to_date,
    register_functions,
    split_address_unit,
    utc_date,
)

D = dt.date
AGES = [
    (D(2000, 2, 29), D(2023, 2, 28), 22),
    (D(2000, 2, 29), D(2023, 3, 1), 23),
    (D(2000, 2, 29), D(2024, 2, 29), 24),
    (D(2017, 10, 15), D(2020, 10, 15), 3),
    (D(2024, 6, 1), D(2024, 2, 28), 0),
    (D(2025, 6, 1), D(2024, 2, 28), -1),
    (None, D(2024, 2, 28), -1),
    (D(2000, 1, 1), None, None),
]

MILLIS = [
    (1672531200000, "UTC", D(2023, 1, 1)),
    (1672531200000, "America/New_York", D(2022, 12, 31)),
    (86399999, "UTC", D(1970, 1, 1)),
    (-1, "UTC", D(1970, 1, 1)),
    (-999, "UTC", D(1970, 1, 1)),
    (-1000, "UTC", D(1969, 12, 31)),
    (None, "UTC", None),
]

ZONES = ["UTC", "America/Sao_Paulo", "Asia/Kolkata", "Pacific/Kiritimati"]


@pytest.fixture
def session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda z: spark.conf.set("spark.sql.session.timeZone", z)
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ZONES)
def test_age_fixture_in_every_session_zone(spark, session_zone, zone):
    session_zone(zone)
    df = spark.createDataFrame(AGES, "birth date, as_of date, expected int")
    rows = df.select(age_years("birth", "as_of").alias("age"), "expected").collect()
    assert [r.age for r in rows] == [r.expected for r in rows]


@pytest.mark.parametrize("zone", ZONES)
def test_epoch_millis_fixture_in_every_session_zone(spark, session_zone, zone):
    session_zone(zone)
    for millis, target, expected in MILLIS:
        df = spark.createDataFrame([(millis,)], "m long")
        assert df.select(epoch_millis_to_date("m", target)).first()[0] == expected


def _calendar_age(birth: dt.date, as_of: dt.date) -> int:
    """Completed years, the long way: count anniversaries (29 Feb celebrated on 1 Mar)."""
    if as_of >= birth:
        years = as_of.year - birth.year
        if (as_of.month, as_of.day) < (birth.month, birth.day):
            years -= 1
        return years
    years = birth.year - as_of.year
    if (birth.month, birth.day) < (as_of.month, as_of.day):
        years -= 1
    return -years


dates = st.dates(min_value=D(1900, 1, 1), max_value=D(2100, 12, 31))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=40))
def test_age_matches_a_calendar_model(spark, pairs):
    df = spark.createDataFrame(pairs, "birth date, as_of date")
    got = [r[0] for r in df.select(age_years("birth", "as_of")).collect()]
    assert got == [_calendar_age(b, a) for b, a in pairs]


def test_utc_date_of_timestamps_ignores_session_zone(spark, session_zone):
    session_zone("Asia/Tokyo")
    df = spark.createDataFrame([(0,), (-1,), (86_400_000_000 - 1,)], "m long") \
        .select(F.timestamp_micros("m").alias("ts"))
    assert [r[0] for r in df.select(utc_date("ts")).collect()] == [D(1970, 1, 1), D(1969, 12, 31), D(1970, 1, 1)]


SPLITS = [
    ("12 Oak St Apt. 4", "12 Oak St", "Apt. 4"),
    ("9 Elm Rd Suite 200", "9 Elm Rd", "Suite 200"),
    ("7 Pine Ave", "7 Pine Ave", ""),
    ("5 Aptos Way", "5", "Aptos Way"),
    ("Suite", "Suite", ""),
    ("Apt 3", "", "Apt 3"),
    ("12  Oak St Apt. 4", "12  Oak St", "Apt. 4"),
    (None, None, None),
]


def test_address_unit_split_fixture(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SPLITS], "street string")
    a1, a2 = split_address_unit("street")
    got = [tuple(r) for r in df.select(a1, a2).collect()]
    assert got == [(x, y) for _, x, y in SPLITS]


def test_registered_functions_in_sql(spark):
    register_functions(spark)
    register_functions(spark)
    row = spark.sql("SELECT toLower('ÀB') a, calculateAge(DATE'2000-02-29', DATE'2023-03-01') b, "
                    "calculateAge(NULL, DATE'2023-03-01') c, calculateAge(DATE'2000-02-29', NULL) d, "
                    "toUpper('ß') e").first()
    assert tuple(row) == ("àb", 23, -1, None, "SS")


def test_registered_functions_leave_no_python_in_the_plan(spark):
    register_functions(spark)
    df = spark.range(3).selectExpr("calculateAge(DATE'2000-01-01', current_date()) AS a")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
