"""What publishing stores, and how often it works out the fact."""

import pyarrow.parquet as pq

from feira.plans import jobs, recommendation
from feira.sources import sinks
from feira.sources.workspace import store
from tests.shop import shop_tables


def codecs(folder):
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in folder.glob("*.parquet")}


def test_checking_the_serving_tables_builds_the_fact_once(spark, tmp_path, monkeypatch):
    class Ran:
        def collect(self):
            return []

        count = collect

    facts = []
    monkeypatch.setattr(jobs.PUB, "stored_fact", lambda tables, fact=None: facts.append("built") or "the fact")
    for publish in ("serving_aggregates_publish", "recommendations_publish"):
        monkeypatch.setattr(jobs.PUB, publish, lambda spark, tables, out, fact=None: facts.append(fact) or Ran())
    assert jobs.check_serving_tables(spark, str(tmp_path), str(tmp_path / "out")).filter("ok").count() == 0
    assert facts == ["built", "the fact", "the fact"]


def test_published_tables_are_packed_with_zstandard(spark, tmp_path):
    rows = spark.range(10).selectExpr("md5(cast(id AS string)) AS product_id")
    sinks.publish_tables(spark, {"ids": (rows, ["product_id"])}, str(tmp_path)).collect()
    assert codecs(tmp_path / "ids") == {"ZSTD"}
    assert store(rows, "ids").count() == 10


def test_recommenders_store_only_the_columns_that_they_use(spark):
    assert recommendation.full_interactions(shop_tables(spark)).columns == list(recommendation.INTERACTION_COLUMNS)
