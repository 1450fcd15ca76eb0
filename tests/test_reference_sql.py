"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from parcelflow.plans import (
    cleaning,
    sold_sql,
)
from tests.compare import diff


def test_flag_report_is_ordered(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    assert diff(cleaning.sold_flag_report(spark, root), sold_sql.SOLD_FLAG_COUNTS_SQL, root, ordered=True) == ""
