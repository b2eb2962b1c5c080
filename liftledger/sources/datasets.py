"""Read and write input datasets, each stored as a Parquet file or folder named ``<dataset>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from liftledger import schemas

DATASETS = {
    "api_counts": schemas.API_COUNTS,
    "api_pages": schemas.API_PAGES,
    "workout_docs": schemas.WORKOUT_DOCS,
    "raw_sets": schemas.RAW_SETS,
    "stored_sets": schemas.CLEAN_SETS,
    "staged_sets": schemas.CLEAN_SETS,
    "dashboard_views": schemas.DASHBOARD_VIEWS,
}


def dataset_path(folder: str, name: str) -> str:
    """Return the path of a dataset."""
    return f"{folder}/{name}.parquet"


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset using its declared schema."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(folder, name))


def read_responses(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the count and page responses."""
    return read_dataset(spark, folder, "api_counts"), read_dataset(
        spark, folder, "api_pages"
    )


def write_responses(counts: DataFrame, pages: DataFrame, folder: str) -> None:
    """Write responses, failing if they exist. Counts are written last so no pull is visible without its pages."""
    pages.write.parquet(dataset_path(folder, "api_pages"))
    counts.write.parquet(dataset_path(folder, "api_counts"))
