"""Jobs agree with their reference SQL run by DuckDB over the same tables (smallest scale and the odd copy)."""

import math
import os

import duckdb
import pytest

from feira.operators.reference_sql import ALL
from feira.plans import jobs

TABLES = ["order_headers", "order_items", "order_payments", "order_reviews", "customers", "products",
          "category_translation", "sellers", "geolocation"]


def norm(v):
    if isinstance(v, float):
        return round(v, 2)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 2)
    return v


def close(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(float(x), float(y), abs_tol=0.0101):
                return False
        elif x != y:
            return False
    return True


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ALL))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.exists(os.path.join(root, "order_headers.parquet")):
        pytest.skip(f"no tables at {root}")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = sorted((tuple(r) for r in con.execute(ALL[name]).fetchall()), key=lambda r: tuple(str(x) for x in r))
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, root).collect()), key=lambda r: tuple(str(x) for x in r))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert close(g, w), (g, w)
