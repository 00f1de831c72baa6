"""Each report with stated SQL must equal DuckDB's answer on the sample tables."""

import pytest

from bibliolake import entrypoints
from bibliolake.oracles import ORACLES
from tests.compare import diff, duckdb_rows, normalize, spark_rows, table_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", SCALES)
def test_matches_duckdb(spark, name, scale):
    root = table_dir(scale)
    cols, expected = duckdb_rows(root, ORACLES[name])
    df = getattr(entrypoints, name)(spark, root)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    actual = normalize(spark_rows(df, cols))
    expected = normalize(expected)
    assert actual == expected, diff(expected, actual)
