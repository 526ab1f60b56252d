"""The audit of the leave-one-out split."""

from feira.plans import jobs
from tests.shop import shop_tables


def test_audit_reads_stored_interactions(spark, tmp_path):
    """The split is made once: its checks don't build the fact from the raw lines again and again."""
    for name, table in shop_tables(spark).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    audit = jobs.leakage_audit(spark, str(tmp_path))
    assert not any("order_items.parquet" in file for file in audit.inputFiles())
    assert [tuple(row) for row in audit.collect()] == [(0, 0, 0)]
