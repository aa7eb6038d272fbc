"""Strict trip-time parsing: odd texts give null, real times parse as UTC in any session time zone."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from taxilake.functions.timestamps import parse_trip_time

TEXTS = [
    "2023-01-10 10:00:00",
    "2023-01-10T10:00:00.123456",
    " 2023-01-10 10:00:00 ",
    "\t2023-01-10 10:00:00\n",
    "2023-01-10 10:00:00.5",
    "2024-02-29 00:00:00",
    "9999-12-31 23:59:59",
    "0001-01-01 00:00:00",
    "2023-02-29 00:00:00",
    "2023-02-30 10:00:00",
    "2023-01-32 10:00:00",
    "2023-01-10 25:00:00",
    "2023-01-10 23:59:60",
    "2023-1-10 10:00:00",
    "2023-01-10  10:00:00",
    "2023-01-10 10:00",
    "2023-01-10 10:00:00.1234567",
    "2023-01-10 10:00:00Z",
    "0000-01-01 00:00:00",
    "N/A",
    "",
    None,
]

EPOCH = dt.datetime(1970, 1, 1)
_SHAPE = re.compile(r"\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?\s*")


def brute_force(text):
    """The same rule by hand: strict shape, a real date and time, year 0000 refused."""
    if text is None:
        return None
    m = _SHAPE.fullmatch(text)
    if not m or m.group(1).startswith("0000"):
        return None
    try:
        value = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int((m.group(3) or "").ljust(6, "0"))
    return value.replace(microsecond=micros)


def test_parse_matches_brute_force_in_utc_and_other_zones(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    expected = {i: brute_force(t) for i, t in enumerate(TEXTS)}
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # Compare epoch microseconds, which do not depend on any time zone.
            got = {r["i"]: r["us"] for r in df.select("i", F.unix_micros(parse_trip_time("t")).alias("us")).collect()}
            for i, value in expected.items():
                want = None if value is None else (value - EPOCH) // dt.timedelta(microseconds=1)
                assert got[i] == want, (zone, TEXTS[i], got[i], want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
