from pyspark.sql import functions as F

from cardlens.functions.parsing import label_int, lenient_double


def test_lenient_double_reads_plain_decimals_only(spark):
    # Made-up feed text, including the dirty forms a feed may deliver.
    cases = [
        ("12.50", 12.5), ("  7.25  ", 7.25), ("-3", -3.0), ("1e3", 1000.0), (".5", 0.5), ("+4.", 4.0),
        ("", None), ("n/a", None), ("NaN", None), ("Infinity", None), ("12,50", None), ("#VALUE!", None),
        ("--", None), ("oops", None), (None, None), ("ERR: " * 80, None),
    ]
    df = spark.createDataFrame(cases, "text string, want double")
    got = df.select("want", lenient_double(F.col("text")).alias("got")).collect()
    for row in got:
        assert row["got"] == row["want"]


def test_label_default_truncates_and_defaults(spark):
    cases = [("1", 1), ("0", 0), ("0.0", 0), ("1.0", 1), (" 1", 1), ("2", 2), ("", 0), (None, 0), ("x", 0), ("1.9", 1), ("-1.5", -1)]
    df = spark.createDataFrame(cases, "text string, want int")
    for row in df.select("want", label_int(F.col("text")).alias("got")).collect():
        assert row["got"] == row["want"]
