"""Each job against the same result stated in DuckDB SQL, on small and odd data."""

import pytest
from compare import assert_same, duck
from builders import data_dir

from tradeflow.plans import (
    detection_sql,
    history,
)


def test_anomalies_table_matches_expected_sql(spark):
    folder = data_dir("odd")
    got = history.anomalies_table(spark, folder)
    assert "description" in got.columns
    assert_same(got, duck(folder), detection_sql.ANOMALIES_TABLE_SQL, check_columns=False)
