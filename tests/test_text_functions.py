"""Column functions on small built rows, odd values included."""

from pyspark.sql import functions as F

from marketscout.functions import (
    category_slug,
    marriage_ratio,
    normalize_city,
    normalize_state,
    pad_zip,
    split_categories,
    strip_ws,
)
from marketscout.functions.text import is_digits


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_pad_zip_never_truncates(spark):
    got = _one(spark, ["2134", "336021234", " 123", "", None, "T5J 1A1", "12345", "1"], pad_zip)
    assert got == ["02134", "336021234", "0 123", "00000", None, "T5J 1A1", "12345", "00001"]


def test_strip_removes_tabs_and_newlines(spark):
    assert _one(spark, [" a b ", "\tx\n", " y ", "", None], strip_ws) == ["a b", "x", "y", "", None]


def test_normalize_state(spark):
    assert _one(spark, ["tx", " ny ", "Ca\t", "XX", None], normalize_state) == ["TX", "NY", "CA", "XX", None]


def test_normalize_city_strips_before_removing_punctuation(spark):
    got = _one(spark, ["Tampa .", "St. Louis", "Fen-Ash", " café\tville ", "", None, "Talridgeven,"], normalize_city)
    assert got == ["TAMPA ", "ST LOUIS", "FENASH", "CAFÉ\tVILLE", "", None, "TALRIDGEVEN"]


def test_split_categories_keeps_empty_pieces(spark):
    got = _one(spark, [None, "a,,b,", " Beauty & Spas , Shopping", "Food,Coffee & Tea", ""], split_categories)
    assert got == [[""], ["a", "", "b", ""], ["Beauty & Spas", "Shopping"], ["Food", "Coffee & Tea"], [""]]


def test_category_slug(spark):
    df = spark.createDataFrame(
        [(["Restaurants", "Food"],), (["Health & Medical"],), (["Bars", "Nightlife"],), (["Pizza", "Sandwiches"],)],
        "labels array<string>",
    )
    got = [r[0] for r in df.select(category_slug("labels")).collect()]
    assert got == ["restaurants_food", "health_medical", "bars_nightlife", "pizza_sandwiches"]


def test_digits_only(spark):
    got = _one(spark, ["12345", "336021234", " 89501", "12345-6789", "T5J 1A1", "", None], is_digits)
    assert got == [True, True, False, False, False, False, None]


def test_marriage_ratio_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(10.0, 40.0), (0.0, 0.0), (5.0, 0.0), (None, 3.0)], "m double, n double")
    got = [r[0] for r in df.select(marriage_ratio("m", "n")).collect()]
    assert got == [0.5, None, None, None]


def test_custom_group_slug_matches_spark_slug(spark):
    from marketscout.operators.scoring import custom_group

    groups = [["Health & Medical"], ["Bars", "Nightlife"], ["Pizza", "Sandwiches"], ["A  &  B", "C&D", "É t"], [" x "]]
    df = spark.createDataFrame([(g,) for g in groups], "labels array<string>")
    spark_slugs = [r[0] for r in df.select(category_slug("labels")).collect()]
    assert spark_slugs == [custom_group(g).category for g in groups]
