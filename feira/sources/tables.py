"""Access to the marketplace tables stored as one Parquet dataset per table.

All raw columns are strings, exactly as the source CSV extracts deliver them;
operators cast. Readers are lazy: Spark prunes columns and pushes filters into
the Parquet scan of whatever a job finally uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine raw marketplace tables, in landing order.
MARKETPLACE_TABLES = (
    "order_headers",
    "order_items",
    "customers",
    "products",
    "sellers",
    "order_payments",
    "order_reviews",
    "category_translation",
    "geolocation",
)

# Declared columns of each raw table, in file order; all are strings.
DECLARED_COLUMNS = {
    "order_headers": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "order_items": [
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    ],
    "customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    ],
    "products": [
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "order_payments": [
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ],
    "order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ],
    "category_translation": ["product_category_name", "product_category_name_english"],
    "geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
        "geolocation_state",
    ],
}


def schema_ddl(entity: str) -> str:
    """All-string DDL schema of a raw entity."""
    return ", ".join(f"`{c}` string" for c in DECLARED_COLUMNS[entity])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored at '<root>/<name>.parquet'."""
    return spark.read.parquet(table_path(root, name))


class Marketplace:
    """Lazy accessor for the marketplace tables under one folder.

    >>> m = Marketplace(spark, "/data/shop")
    >>> m.order_items  # DataFrame over /data/shop/order_items.parquet
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self[name]
