"""Streams over made-up shop rows that arrive in any order."""

from feira.operators import reports as B
from feira.operators.clean import build_fact_from
from feira.sources.workspace import scratch_path
from feira.streaming import reports as ST
from tests.shop import shop_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_monthly_gmv_counts_rows_that_arrive_before_their_order(spark):
    shop = shop_tables(spark)
    folder = scratch_path(spark, "gmv-stream")
    tables = ("order_headers", "order_items", "order_payments")
    arrive = lambda name, condition: shop[name].filter(condition).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")

    def run():
        ST.monthly_gmv_stream(spark, *[f"{folder}/{t}" for t in tables], f"{folder}/ck", f"{folder}/out").awaitTermination()
        return rows(spark.read.parquet(f"{folder}/out"))

    arrive("order_headers", "order_id = 'o2'")
    arrive("order_items", "order_id != 'o1' OR order_item_id = '1'")
    arrive("order_payments", "true")
    assert run() == [("2018-01", 1, 100.0, 1, 100.0)]
    # The other orders come after their lines, one line comes late, and a few rows come again.
    arrive("order_headers", "true")
    arrive("order_items", "order_id = 'o1'")
    arrive("order_payments", "order_id = 'o1'")
    # Lines and orders without an id belong to nobody.
    shop["order_headers"].filter("order_id = 'o2'").selectExpr("CAST(NULL AS string) AS order_id", "* EXCEPT (order_id)").write.mode(
        "append").parquet(f"{folder}/order_headers")
    shop["order_items"].filter("order_id = 'o2'").selectExpr("CAST(NULL AS string) AS order_id", "* EXCEPT (order_id)").write.mode(
        "append").parquet(f"{folder}/order_items")
    assert run() == rows(B.monthly_gmv(build_fact_from(shop)))
