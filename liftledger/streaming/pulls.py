"""Track pull completeness from the streams of count and page responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence, when
from pyspark.sql.types import LongType, TimestampNTZType

from liftledger.functions.payloads import HTTP_OK
from liftledger.operators.pulls import PAGE_KEY, parse_pull_counts
from liftledger.schemas import struct
from liftledger.streaming.live_table import LiveTable

# Salt the join key with this many buckets so that a large pull, such as a club's, does not skew state onto one task.
NUM_JOIN_BUCKETS = 1024

_PULL_COLUMNS = ("pull_id", "athlete_id", "pulled_at", "expected_pages")


class PullProgress(LiveTable):
    """Expected and landed pages per pull, from a stream-stream join. Pages may arrive before the count response."""

    SCHEMA = struct(
        pull_id=LongType(),
        athlete_id=LongType(),
        pulled_at=TimestampNTZType(),
        expected_pages=LongType(),
        pages_landed=LongType(),
        last_fetched_at=TimestampNTZType(),
    )
    KEY = ("pull_id",)

    def changes(self, counts: DataFrame, pages: DataFrame) -> DataFrame:
        expected_pages = col("expected_pages")
        page = col("page")
        pulls = parse_pull_counts(counts).select(*_PULL_COLUMNS)
        salts = explode(
            sequence(
                lit(0), least(expected_pages, lit(NUM_JOIN_BUCKETS)).cast("int") - 1
            )
        )
        landed_pages = (
            pages.where((col("status") == HTTP_OK) & (page >= 1))
            .select(*PAGE_KEY, col("fetched_at").alias("last_fetched_at"))
            .dropDuplicates(PAGE_KEY)
            .withColumn("lane", (page - 1) % NUM_JOIN_BUCKETS)
            .join(
                pulls.where(expected_pages > 0).withColumn("lane", salts),
                ["pull_id", "lane"],
            )
            .where(page <= expected_pages)
            .select(*_PULL_COLUMNS, "last_fetched_at", lit(1).alias("pages_landed"))
        )
        return landed_pages.unionByName(
            pulls.withColumn("pages_landed", lit(0)), allowMissingColumns=True
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_PULL_COLUMNS).agg(
            F.sum("pages_landed").alias("pages_landed"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )

    def present(self, df: DataFrame) -> DataFrame:
        is_ready = col("pages_landed").eqNullSafe(col("expected_pages"))
        ready_at = when(is_ready, coalesce("last_fetched_at", "pulled_at"))
        return df.select(
            "pull_id",
            "athlete_id",
            "expected_pages",
            "pages_landed",
            is_ready.alias("ready"),
            ready_at.alias("ready_at"),
        )
