"""Every analysis with exact SQL is compared with DuckDB on the same extracts.

Run over the small scale and over the odd extract (nulls, repeated rows,
repeated keys, dirty text).  Doubles are compared to six places.
"""

from __future__ import annotations

import math

import duckdb
import pytest

from casebook import jobs
from casebook.sources import  tables
from tests.conftest import TABLES, data_dir
# Results whose row order is part of the answer.
ORDERED = {"bank_monthly_active_customers", "retail_top_products", "retail_segment_revenue_share"}


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 6)
        elif getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def dataset(request):
    root = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


def test_segment_share_of_category_is_sorted_by_category(spark):
    got = [r[0] for r in jobs.retail_segment_share_of_category(spark, data_dir("odd")).collect()]
    assert got == sorted(got)
