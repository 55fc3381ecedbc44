import pytest
from pyspark.sql import functions as F

from tabforge.functions.parsing import clean_category, parse, parses, register_wallclock_function
from tabforge.functions.text import char_length, word_count
from tabforge.operators.typing import cast_table


def test_words_and_lengths(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (None,), ("é😀",)], "s string")
    got = df.select(word_count("s").alias("w"), char_length("s").alias("l")).collect()
    assert [(r.w, r.l) for r in got] == [(4, 5), (1, 0), (None, None), (1, 2)]


def test_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2019-03-10 02:30:09.987654321",)], "s string")
        r = df.select(
            parse("s", "timestamp_ms").cast("string").alias("ms"),
            parse("s", "timestamp_s").cast("string").alias("sec"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.ms == "2019-03-10 02:30:09.987"
    assert r.sec == "2019-03-10 02:30:09"


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2024-01-01 10:53:41.5", True),
        ("2024-01-01 10:53:41.123456789", True),
        ("2024-01-01 10:53:41", False),
        ("2024-01-01T10:53:41.123", False),
        ("", False),
        ("junk", False),
        ("0000-00-00 00:00:00.000000000", False),
        ("2023-02-29 00:00:00.1", False),
        ("2024-02-29 23:59:59.9", True),
        ("2024-01-01 24:00:00.0", False),
        ("2024-01-01 23:59:60.0", False),
        (" 2024-01-01 10:53:41.5", False),
        ("2024-01-01 10:53:41.1234567890", False),
    ],
)
def test_wallclock_validity(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    r = df.select(parse("s", "timestamp_ms").alias("v"), parses("s", "timestamp_ms").alias("ok")).first()
    assert r.ok is ok
    assert (r.v is not None) is ok


def test_fraction_is_cut_not_rounded(spark):
    df = spark.createDataFrame([("2024-05-06 07:08:09.9999",), ("2024-05-06 07:08:09.5",)], "s string")
    got = [r[0] for r in df.select(parse("s", "timestamp_ms").cast("string")).collect()]
    assert got == ["2024-05-06 07:08:09.999", "2024-05-06 07:08:09.5"]


@pytest.mark.parametrize(
    "text, value",
    [(" 1 ", 1), ("+5", 5), ("-128", -128), ("127", 127), ("300", None), ("1.0", None), ("", None), ("N/A", None)],
)
def test_tinyint(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse("s", "tinyint")).first()[0] == value


@pytest.mark.parametrize(
    "text, value",
    [("12.50", 12.5), ("  22.00", 22.0), ("-3", -3.0), ("12,50", None), ("N/A", None), ("", None),
     ("5.", None), (".5", None), ("+5", None), ("1e3", None), ("NaN", None)],
)
def test_decimal(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse("s", "double")).first()[0] == value


def test_null_is_valid(spark):
    df = spark.createDataFrame([(None,)], "s string")
    r = df.select(parse("s", "double").alias("v"), parses("s", "double").alias("ok")).first()
    assert r.v is None and r.ok is True


def test_clean_category(spark):
    df = spark.createDataFrame([(" CASH ",), ("",), ("   ",), (None,), ("Çamlı",)], "s string")
    assert [r[0] for r in df.select(clean_category("s")).collect()] == ["cash", None, None, None, "çamlı"]


def test_strict_cast_names_the_column(spark):
    df = spark.createDataFrame([("1", "x"), ("300", "y")], "p string, other string")
    with pytest.raises(Exception, match="passengers|p:"):
        cast_table(df.withColumnRenamed("p", "passengers"), {"passengers": "tinyint"}).collect()


def test_strict_cast_keeps_other_columns(spark):
    df = spark.createDataFrame([("1", " X ")], "p string, other string")
    out = cast_table(df, {"p": "tinyint"})
    assert out.columns == ["p", "other"]
    assert out.schema["p"].dataType.simpleString() == "tinyint"
    assert out.first().other == " X "


def test_registered_sql_function(spark):
    name = register_wallclock_function(spark, "parse_wallclock_test", unit="s")
    r = spark.sql(f"SELECT CAST({name}('2024-01-02 03:04:05.999') AS STRING) a, {name}('bad') b").first()
    assert r.a == "2024-01-02 03:04:05" and r.b is None
