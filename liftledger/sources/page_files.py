"""Read and write page responses as JSON Lines files, one line per page.

Each line stores the body as a string alongside its pull ID and page number. This lets many pages share a file, while
a truncated body stays identifiable and cannot corrupt adjacent records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from liftledger.functions.payloads import HTTP_OK
from liftledger.operators.pulls import PAGE_KEY
from liftledger.schemas import API_PAGES, enforce_schema

PAGE_LINE = StructType([API_PAGES[name] for name in (*PAGE_KEY, "body")])


def write_page_files(pages: DataFrame, folder: str) -> None:
    """Write successful responses, deduplicated by page key. Fails if the folder exists."""
    successful_pages = enforce_schema(pages.where(col("status") == HTTP_OK), PAGE_LINE)
    successful_pages.dropDuplicates(PAGE_KEY).write.json(folder)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pull ID, page number and raw body of each landed page. Fails fast if a file itself is malformed."""
    return spark.read.schema(PAGE_LINE).option("mode", "FAILFAST").json(folder)
