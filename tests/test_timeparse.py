import datetime as dt

from pyspark.sql import functions as F

from shoal.functions.timeparse import parse_report_time, time_shape


def test_accepted_and_rejected_shapes(spark):
    cases = [
        ("2020-04-01 21:58:49", dt.datetime(2020, 4, 1, 21, 58, 49), "dash"),
        ("2020-06-01 02:32:50+02", dt.datetime(2020, 6, 1, 0, 32, 50), "dash_offset"),
        ("2020-06-01 02:32:50+02:30", dt.datetime(2020, 6, 1, 0, 2, 50), "dash_offset"),
        ("2020-06-01 02:32:50+0530", None, "dash_offset"),
        ("2020-06-01 02:32:50+00", dt.datetime(2020, 6, 1, 2, 32, 50), "dash_offset"),
        ("3/8/20 5:31", dt.datetime(2020, 3, 8, 5, 31), "slash_2"),
        ("12/31/69 23:59", dt.datetime(1969, 12, 31, 23, 59), "slash_2"),
        ("1/1/68 0:00", dt.datetime(2068, 1, 1, 0, 0), "slash_2"),
        ("1/22/2020 17:00", dt.datetime(2020, 1, 22, 17, 0), "slash_4"),
        ("2020-03-08T17:33:03", None, "iso_t"),
        ("2020-03-08", None, "other"),
        ("2020-02-30 10:00:00", None, "dash"),
        ("13/1/2020 10:00", None, "slash_4"),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(parse_report_time(F.col("s")).alias("t"), time_shape(F.col("s")).alias("k")).collect()
    for (text, want, shape), row in zip(cases, got):
        assert row["t"] == want, text
        assert row["k"] == shape, text
