"""Hour windows open on the hour, in any session time zone."""

from pyspark.sql import functions as F

from hostgraph.operators.connections import tumbling_hour_window

H = 3600000
T = 1704067200000


def test_boundaries_and_a_time_zone_off_the_hour(spark):
    times = [T - 1, T, T + H - 1, T + H, -1]
    rows = spark.createDataFrame([(t, "a", "b") for t in times], "time long, source string, dest string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        windows = tumbling_hour_window(rows).select(
            "time", F.unix_millis("window_start").alias("start"), F.unix_millis("window_end").alias("end")
        )
        found = {r.time: (r.start, r.end) for r in windows.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {t: (t // H * H, t // H * H + H) for t in times}
