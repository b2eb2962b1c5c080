"""Pulls: attempts to fetch one account's whole history, landed as a count response and page responses.

A pull is read like a client would read it, from page 1 until its count is reached or a page is bad. Here all pages
are decoded side by side and the stopping point is found afterwards, so a club's long pull is spread like any other.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc,
    inline,
    least,
    lit,
    min_by,
    sha2,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from liftledger.functions.payloads import (
    HTTP_OK,
    page_count,
    parse_page_workouts,
    workout_count,
)
from liftledger.operators.documents import flatten_workouts, explode_workouts
from liftledger.plans.joins import lookup_join
from liftledger.plans.ordering import repeat_rows, first_per_key, with_position
from liftledger.plans.scratch import materialize
from liftledger.schemas import PAGE_BODY, WORKOUT, struct

PAGE_KEY = ["pull_id", "page"]
PULL_ORDER = ("pulled_at", "pull_id")

_IDS_ONLY = struct(workouts=ArrayType(struct(id=StringType())))


def parse_pull_counts(counts: DataFrame) -> DataFrame:
    """One row per pull with its ``workout_count`` and ``expected_pages``, both null if the count request failed."""
    count = workout_count(col("status"), col("body"))
    pulls = counts.select(
        "pull_id", "athlete_id", "pulled_at", count.alias("workout_count")
    )
    return pulls.withColumn("expected_pages", page_count(col("workout_count")))


def explode_page_numbers(pulls: DataFrame, last_page: Column) -> DataFrame:
    """Repeat each pull for every ``page`` from 1 to ``last_page``."""
    return repeat_rows(pulls, ["pull_id"], last_page, "page").withColumn(
        "page", col("page").cast("int")
    )


@dataclass(frozen=True)
class Extraction:
    """Decoded pulls.

    ``pulls`` has one row per pull. ``decoded`` has one row per expected page, with its ``workouts`` or the ``fault``
    that it has instead: page_missing, page_failed or page_unreadable.
    """

    pulls: DataFrame
    decoded: DataFrame

    def _stops(self) -> DataFrame:
        bad_pages = self.decoded.where(col("fault").isNotNull()).groupBy("pull_id")
        return bad_pages.agg(
            F.min("page").alias("stopped_at"), min_by("fault", "page").alias("fault")
        )

    def progress(self) -> DataFrame:
        """The pulls with their ``pages_read`` and the ``fault`` that ended them early, if any."""
        return self.pulls.join(self._stops(), "pull_id", "left").select(
            *self.pulls.columns,
            coalesce(col("stopped_at") - 1, "expected_pages").alias("pages_read"),
            when(col("workout_count").isNull(), "count_failed")
            .otherwise(col("fault"))
            .alias("fault"),
        )

    def failures(self) -> DataFrame:
        """The progress of the pulls whose count failed or that stopped early."""
        return self.progress().where(col("fault").isNotNull())

    def workouts(self, skip_stopped: bool = False) -> DataFrame:
        """One row per workout listed on a page before its pull stopped. ``skip_stopped`` leaves such pulls out."""
        good_pages = self.decoded.where(col("fault").isNull()).drop("fault")
        stops = self._stops().drop("fault")
        pages = lookup_join(good_pages, stops, ["pull_id"], spread=["page"], how="left")
        never_stopped = col("stopped_at").isNull()
        was_read = (
            never_stopped
            if skip_stopped
            else never_stopped | (col("page") < col("stopped_at"))
        )
        return explode_workouts(pages.where(was_read).select(*good_pages.columns))

    def sets(self) -> DataFrame:
        """The raw sets of those workouts, behind their ``pull_id`` and ``page``."""
        return flatten_workouts(self.workouts(), carry=[*PAGE_KEY, "athlete_id"])


def extract(
    counts: DataFrame, pages: DataFrame, schema: StructType = PAGE_BODY
) -> Extraction:
    """Decode every expected page of the given pulls, once. A pull that fails does not affect the others."""
    pulls = parse_pull_counts(counts).fillna({"expected_pages": 0})
    landed = pages.groupBy("pull_id").agg(F.count("*").alias("landed"))
    # With n pages landed, one of the first n + 1 is missing. So a wildly high count costs nothing to check.
    last_page = least("expected_pages", coalesce("landed", lit(0)) + 1)
    expected = explode_page_numbers(pulls.join(landed, "pull_id", "left"), last_page)
    # The hint keeps the bodies where dropping repeats has put them; their compressed size invites a broadcast.
    responses = pages.dropDuplicates(PAGE_KEY).hint("merge")
    status = col("status")
    fault = (
        when(status.isNull(), "page_missing")
        .when(status != HTTP_OK, "page_failed")
        .when(col("workouts").isNull(), "page_unreadable")
    )
    decoded = (
        expected.join(responses, PAGE_KEY, "left")
        .withColumn(
            "workouts",
            when(status == HTTP_OK, parse_page_workouts(col("body"), schema)),
        )
        .select(*PAGE_KEY, "athlete_id", "pulled_at", fault.alias("fault"), "workouts")
    )
    return Extraction(pulls, materialize(decoded))


def _audit(progress: DataFrame, listings: DataFrame) -> DataFrame:
    tallies = listings.groupBy("pull_id").agg(
        F.count("*").alias("workouts_read"),
        count_distinct("id").alias("distinct_workouts"),
    )
    matches = col("distinct_workouts") == col("workout_count")
    return (
        progress.join(tallies, "pull_id", "left")
        .fillna(0, ["workouts_read", "distinct_workouts"])
        .withColumn(
            "outcome",
            coalesce("fault", when(matches, "complete").otherwise("count_mismatch")),
        )
        .drop("fault")
    )


def audit_pulls(counts: DataFrame, pages: DataFrame) -> DataFrame:
    """Check every pull against its count. Only the ids of the workouts are decoded.

    The ``outcome`` is count_failed, the fault of the page that stopped the pull, count_mismatch or complete.
    """
    extraction = extract(counts, pages, _IDS_ONLY)
    return _audit(extraction.progress(), extraction.workouts()).drop("pulled_at")


def get_latest_trusted_pulls(extraction: Extraction, pages: DataFrame) -> DataFrame:
    """Each ``athlete_id`` with the last ``pull_id`` that surely holds their whole history.

    Such a pull is complete and not empty, and no page has landed beyond its count, which would show that to be too low.
    """
    last_pages = pages.groupBy("pull_id").agg(F.max("page").alias("last_page"))
    audit = _audit(extraction.progress(), extraction.workouts()).join(
        last_pages, "pull_id"
    )
    trusted = audit.where((col("outcome") == "complete") & (col("workout_count") > 0))
    trusted = trusted.where(col("last_page") <= col("expected_pages"))
    return first_per_key(trusted, ["athlete_id"], list(map(desc, PULL_ORDER))).select(
        "athlete_id", "pull_id"
    )


def _with_adjacent_pull_ids(pulls: DataFrame) -> DataFrame:
    """Add ``previous_pull_id`` and ``next_pull_id`` within each athlete, however many pulls one athlete has."""
    numbered = with_position(pulls, PULL_ORDER, ["athlete_id"])

    def shifted(step: int, name: str) -> DataFrame:
        return numbered.select(
            "athlete_id",
            (col("position") + step).alias("position"),
            col("pull_id").alias(name),
        )

    place = ["athlete_id", "position"]
    return numbered.join(shifted(1, "previous_pull_id"), place, "left").join(
        shifted(-1, "next_pull_id"), place, "left"
    )


def diff_consecutive_pulls(counts: DataFrame, pages: DataFrame) -> DataFrame:
    """The workouts that were added, edited or removed between an athlete's consecutive complete pulls.

    Workouts are compared by a SHA-256 digest of their decoded fields, so the documents are never shuffled. Of a
    workout that one pull lists twice, the first listing counts.
    """
    extraction = extract(counts, pages)
    digest = unhex(sha2(to_json(F.struct(*WORKOUT.names)), 256))
    digests = extraction.workouts().select(
        *PAGE_KEY, "position", "id", digest.alias("digest")
    )
    listings = materialize(
        first_per_key(digests, ["id", "pull_id"], ["page", "position"]).drop(
            "page", "position"
        )
    )
    complete = _audit(extraction.progress(), listings).where(
        col("outcome") == "complete"
    )
    links = _with_adjacent_pull_ids(complete.select("athlete_id", *PULL_ORDER)).drop(
        "position", "pulled_at"
    )

    def side(later_pull: str, earlier_pull: str, is_later: bool) -> Column:
        pair = col(later_pull).alias("pull_id"), col(earlier_pull).alias(
            "previous_pull_id"
        )
        return F.struct(*pair, lit(is_later).alias("is_later"))

    # Each listing is the later side of one comparison and the earlier side of the next.
    sides = array(
        side("pull_id", "previous_pull_id", True),
        side("next_pull_id", "pull_id", False),
    )
    before, after = col("before"), col("after")
    change = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("edited")
    )
    return (
        lookup_join(listings, links, ["pull_id"], spread=["id"])
        .select(col("id").alias("workout_id"), "athlete_id", "digest", inline(sides))
        .dropna(subset=["pull_id", "previous_pull_id"])
        .groupBy("workout_id", "pull_id", "athlete_id", "previous_pull_id")
        .agg(
            F.max(when(~col("is_later"), col("digest"))).alias("before"),
            F.max(when(col("is_later"), col("digest"))).alias("after"),
        )
        .where(~before.eqNullSafe(after))
        .select(
            "pull_id",
            "workout_id",
            "athlete_id",
            "previous_pull_id",
            change.alias("change"),
        )
    )
