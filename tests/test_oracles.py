"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from almanac import jobs
from almanac.oracles import ORACLE_SQL
from tests.compare import assert_same_rows
from tests.conftest import data_root

ORDERED = {"sort_panel"}

# A JSON number is read into a VARIANT, which keeps decimals exactly but has
# no negative zero: the text of -0.0 reads back as 0.0 (the number is equal).
SIGNED_ZERO_TEXT = {"coerce_numeric": ("value", "-0.0", "0.0")}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, name, sf):
    root = os.path.join(data_root(), sf)
    df = getattr(jobs, name)(spark, root)
    sql = ORACLE_SQL[name]
    if name in SIGNED_ZERO_TEXT:
        col, signed, unsigned = SIGNED_ZERO_TEXT[name]
        sql = (f"SELECT * REPLACE (CASE WHEN {col} = '{signed}' THEN '{unsigned}' ELSE {col} END AS {col}) "
               f"FROM ({sql})")
    assert_same_rows(df, root, sql, ordered=name in ORDERED)
