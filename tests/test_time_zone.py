"""Results that render or bucket time do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import functions as F

from flowlens.functions.time import utc_date, utc_hour, utc_text


def test_utc_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([(1704149999,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_text("t").alias("text"),
                            F.unix_seconds(utc_hour("t")).alias("hour"), utc_date("t").alias("day")).first()
            results.append((row["text"], row["hour"], row["day"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == "2024-01-01T22:59:59"
    assert results[0][1] == 1704146400
    assert results[0][2] == datetime(2024, 1, 1).date()


def test_utc_text_in_skipped_and_repeated_hours(spark):
    df = spark.sql("SELECT timestamp_micros(s) AS t FROM VALUES (1710037800000007), (1730611800000000), (1730615400000000) AS x(s)")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        texts = [r[0] for r in df.select(utc_text("t", microseconds=True)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert texts == ["2024-03-10T02:30:00.000007", "2024-11-03T05:30:00.000000", "2024-11-03T06:30:00.000000"]
