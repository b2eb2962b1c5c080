"""Run user-supplied SQL against the stored sets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

VIEW_NAME = "workouts"


def run_sql(
    sets: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL query with the sets exposed as ``workouts``, binding ``:name`` markers from ``parameters``.

    The statement must parse as a query, so it is read-only. ``workouts`` is a CTE scoped to that query.
    """
    spark = sets.sparkSession
    query = statement.strip().rstrip(";")
    spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    escaped = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {VIEW_NAME} AS (SELECT * FROM {{sets}}) (\n{escaped}\n)",
        dict(parameters or {}),
        sets=sets,
    )
