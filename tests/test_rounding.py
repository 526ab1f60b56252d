"""Ratios and means are rounded once, from the exact quotient; strict parsing and the rules around it."""

from pyspark.sql import functions as F

from feira.functions.numeric import mean, ratio
from feira.functions.parse import money, timestamp
from feira.functions.sentiment import Lexicon, score_tokens
from feira.operators.checks import SERVING_FIELDS
from feira.operators.serving import leaderboard
from feira.sources.sinks import export_delimited
from feira.sources.workspace import scratch_path


def test_quotients_just_below_a_tie_stay_below(spark):
    row = spark.range(1).select(ratio(F.lit(1), F.lit(20001), 4), ratio(F.lit(1), F.lit(20000), 4), ratio(F.lit(1), F.lit(0), 4)).first()
    assert tuple(row) == (0.0, 0.0001, None)
    values = spark.createDataFrame([("0.0049",), ("0.0050",), ("0.0050",), (None,)], "v string").select(F.col("v").cast("decimal(10,4)"))
    assert values.agg(mean("v", 2)).first()[0] == 0.0
    assert values.limit(0).agg(mean("v", 2)).first()[0] is None


def test_text_before_a_final_line_break_is_not_a_value(spark):
    row = spark.range(1).select(money(F.lit("12.50\n")), money(F.lit("12.50")).cast("double"), timestamp(F.lit("2022-01-02 03:04:05\n")),
                                timestamp(F.lit("2022-02-30 03:04:05")), timestamp(F.lit("2022-01-02 03:04:05")).cast("string")).first()
    assert tuple(row) == (None, 12.5, None, None, "2022-01-02 03:04:05")


def test_a_phrase_of_one_word_counts_as_word_too(spark):
    lexicon = Lexicon(positive=("bom",), negative=("ruim",), negators=("nao",), phrases=("ruim",))
    assert spark.range(1).select(score_tokens(F.lit("bom ruim"), lexicon)).first()[0] == -0.5


def test_leaderboard_columns(spark):
    table = spark.createDataFrame([("a" * 20, "toys", 3, 9.5), ("b" * 20, "toys", 7, 12.0)], "product_id string, category string, items_sold int, revenue double")
    found = leaderboard(table, "revenue", 1, "product_id", "product")
    assert found.columns == ["position", "product_id", "category", "revenue", "label"]
    assert tuple(found.first()) == (1, "b" * 20, "toys", 12.0, "b" * 16 + "... (toys)")


def test_required_fields_of_serving_tables():
    assert "avg_paid_per_line" in SERVING_FIELDS["monthly_gmv"]
    assert "avg_line_revenue" in SERVING_FIELDS["state_revenue"]


def test_export_keeps_padded_text(spark):
    path = scratch_path(spark, "export")
    export_delimited(spark.createDataFrame([(" padded ", 1)], "a string, b int"), path)
    assert {row.value for row in spark.read.text(path).collect()} == {"a,b", " padded ,1"}
