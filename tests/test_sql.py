"""User-supplied SQL has read-only access to the sets through the ``workouts`` view."""

import pytest
from pyspark.errors import ParseException

from liftledger.schemas import CLEAN_SETS
from liftledger.sources.sql import run_sql
from tests.support import make_clean_set, make_df, rows


@pytest.fixture
def sets(spark):
    return make_df(
        spark, [make_clean_set(set_index=index) for index in range(3)], CLEAN_SETS
    )


def test_runs_parameterized_query(spark, sets):
    statement = "WITH later AS (SELECT * FROM workouts WHERE set_index >= :first) SELECT '{}', count(*) FROM later;"
    assert rows(run_sql(sets, statement, {"first": 1})) == [("{}", 2)]
    assert not spark.catalog.tableExists("workouts")


def test_preserves_result_order(sets):
    result_df = run_sql(
        sets, "SELECT set_index FROM workouts ORDER BY set_index DESC -- newest first"
    )
    assert [row.set_index for row in result_df.collect()] == [2, 1, 0]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW workouts",
        "INSERT INTO workouts SELECT * FROM workouts",
        "SELECT 1; DROP VIEW workouts",
    ],
)
def test_rejects_non_query_statements(sets, statement):
    with pytest.raises(ParseException):
        run_sql(sets, statement)
