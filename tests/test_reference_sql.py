"""Every query with reference SQL returns the same rows as that SQL run by DuckDB,
on the sf0.01 tables and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, spark_rows
from conftest import data_root
from examflow.plans.catalog import job
from examflow.plans.oracles import oracle_queries

ORACLES = oracle_queries()
SPARK_ONLY = {"stream_extract_responses"}


@pytest.mark.parametrize("name", sorted(set(ORACLES) - SPARK_ONLY))
def test_query_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    got = spark_rows(df)
    want = duckdb_rows(ORACLES[name], sf001, df.columns)
    extra, missing = diff(got, want)
    assert not extra and not missing, f"{name}: {len(extra)} extra, {len(missing)} missing; e.g. {extra[:2]} / {missing[:2]}"


@pytest.mark.parametrize("name", sorted(set(ORACLES) - SPARK_ONLY))
def test_query_matches_reference_sql_on_dirty_tables(spark, name):
    base = data_root() / "odd"
    if not base.is_dir():
        pytest.skip("no dirty copy of the tables")
    df = job(name)(spark, str(base))
    extra, missing = diff(spark_rows(df), duckdb_rows(ORACLES[name], str(base), df.columns))
    assert not extra and not missing, f"{name}: {len(extra)} extra, {len(missing)} missing; e.g. {extra[:2]} / {missing[:2]}"
