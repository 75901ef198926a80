"""Every query with a SQL statement of its result beside its code is run
on Spark and on DuckDB over the same tables; the results must be equal as
multisets."""

from __future__ import annotations

import pytest
from compare import diff, rows_of_duckdb, rows_of_spark

from curato import jobs
from curato.oracles import result_sql

SQL = result_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_result_sql(spark, data_root, name, folder):
    root = str(data_root / folder)
    df = getattr(jobs, f"{name}_job")(spark, root)
    cols, expected = rows_of_duckdb(SQL[name], root)
    assert df.columns == cols
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)
