import datetime as dt

from pyspark.sql import functions as F

from clipscope.functions.dates import calendar_date, hours_between, utc_instant


def test_calendar_date_shapes(spark):
    rows = [
        ("2019-08-29T11:43:49Z", dt.date(2019, 8, 29)),
        ("2019-08-29 11:43", dt.date(2019, 8, 29)),
        ("2019-08-29", dt.date(2019, 8, 29)),
        ("2019-02-30T00:00:00Z", None),
        ("2019-08-29x", None),
        ("29/08/2019", None),
        ("yesterday", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r["d"] for r in df.select(calendar_date(F.col("s")).alias("d")).collect()]
    assert got == [r[1] for r in rows]


def test_instants_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(
                [("2023-10-31T23:30:00Z",), ("2023-10-31T23:30:00.250Z",), ("2023-10-31 23:30",), ("n/a",)], "s string"
            )
            out = df.select(F.unix_micros(utc_instant(F.col("s"))).alias("u"),
                            calendar_date(F.col("s")).alias("d")).collect()
            base = int(dt.datetime(2023, 10, 31, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
            assert [r["u"] for r in out] == [base, base + 250_000, None, None]
            assert out[0]["d"] == dt.date(2023, 10, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hours_between(spark):
    df = spark.createDataFrame([("2020-01-01T00:00:00Z", "2020-01-01T01:30:00Z")], "a string, b string")
    h = df.select(hours_between(utc_instant(F.col("b")), utc_instant(F.col("a"))).alias("h")).first()["h"]
    assert h == 1.5
