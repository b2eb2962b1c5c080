"""Fetching many accounts' histories from an API that answers count requests and page requests.

Requests are made by the executors. Every response is stored before anything reads it, so later steps and their
retries never call the API again. Access keys are neither stored nor logged.
"""

import datetime as dt
import email.utils
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, least, lit, when, xxhash64
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from liftledger.functions.payloads import HTTP_OK, PAGE_SIZE, parse_page_workouts
from liftledger.operators.pulls import explode_page_numbers, parse_pull_counts
from liftledger.plans.scratch import materialize
from liftledger.schemas import API_COUNTS, API_PAGES, enforce_schema, struct

# The code that runs in tasks travels with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCOUNTS = struct(athlete_id=LongType(), access_key=StringType())
# The status of a request that got no response at all. Its body is the name of the error.
NO_RESPONSE = 0

_RESPONSE_SCHEMA = StructType([ACCOUNTS["athlete_id"], *API_PAGES])
_RESPONSES_PER_BATCH = 256
# Refusals that asking again may overcome: request timeout and too many requests.
_RETRYABLE_CLIENT_STATUSES = (408, 429)
_MAX_BACKOFF_EXPONENT = 5
_FIRST_WAVE_PAGES, _WAVE_GROWTH = 200, 10

Response = tuple[int, str | None]


class Transport(Protocol):
    """The way to the API. It is pickled and sent to the executors, and returns an HTTP status and a body."""

    def count(self, access_key: str) -> Response:
        """Ask how many workouts the account has."""

    def page(self, access_key: str, page: int) -> Response:
        """Ask for one page of the account's workouts, numbered from 1."""


@dataclass(frozen=True)
class HttpTransport:
    """The API over HTTP, with the access key in the ``api-key`` header.

    After a response with ``Retry-After`` it waits that long, up to ``max_wait_seconds``, before anything else is asked.
    """

    base_url: str
    timeout_seconds: float = 30.0
    max_wait_seconds: float = 300.0

    def count(self, access_key: str) -> Response:
        """GET ``workouts/count``."""
        return self._get("workouts/count", access_key)

    def page(self, access_key: str, page: int) -> Response:
        """GET one page of ``workouts``."""
        return self._get(
            f"workouts?{urllib.parse.urlencode({'page': page, 'pageSize': PAGE_SIZE})}",
            access_key,
        )

    def _get(self, resource: str, access_key: str) -> Response:
        url = f"{self.base_url.rstrip('/')}/{resource}"
        request = urllib.request.Request(url, headers={"accept": "application/json"})
        request.add_unredirected_header("api-key", access_key)
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as refusal:
            response = refusal
        with response:
            body = response.read().decode("utf-8", errors="replace")
        if wait := _parse_retry_after(response.headers.get("Retry-After")):
            time.sleep(min(wait, self.max_wait_seconds))
        return response.status, body


def _parse_retry_after(retry_after: str | None) -> float:
    """The wait that a ``Retry-After`` header asks for, in seconds or as a date; 0 if it is absent or unreadable."""
    if retry_after and retry_after.strip().isdecimal():
        return int(retry_after)
    moment = email.utils.parsedate_tz(retry_after)
    return max(email.utils.mktime_tz(moment) - time.time(), 0) if moment else 0


def _is_json(body: str | None) -> bool:
    try:
        json.loads(body or "")
    except ValueError:
        return False
    return True


def _is_retryable(status: int, body: str | None) -> bool:
    """Whether a response is a failure that need not last. A wrong key or a missing page will stay so."""
    if status == HTTP_OK:
        return not _is_json(body)
    return not 400 <= status < 500 or status in _RETRYABLE_CLIENT_STATUSES


@dataclass
class _Client:
    """Answers the requests of one task. A request without a page number is a count request."""

    transport: Transport
    retry_seconds: float
    failures_in_a_row: int = 0

    def _attempt(self, access_key: str, page: int | None) -> Response:
        try:
            return (
                self.transport.count(access_key)
                if page is None
                else self.transport.page(access_key, page)
            )
        except Exception as error:
            # One account's trouble must not fail the task. The message is left out because it may quote the key.
            return NO_RESPONSE, type(error).__name__

    def _answer(self, request: dict) -> dict:
        status, body = self._attempt(request["access_key"], request["page"])
        if failed := _is_retryable(status, body):
            time.sleep(
                self.retry_seconds
                * 2 ** min(self.failures_in_a_row, _MAX_BACKOFF_EXPONENT)
            )
            status, body = self._attempt(request["access_key"], request["page"])
            failed = _is_retryable(status, body)
        self.failures_in_a_row = self.failures_in_a_row + 1 if failed else 0
        return {
            **request,
            "fetched_at": dt.datetime.now(dt.UTC).replace(tzinfo=None),
            "status": status,
            "body": body,
        }

    def answer_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(_RESPONSE_SCHEMA)
        for batch in batches:
            for offset in range(0, len(batch), _RESPONSES_PER_BATCH):
                requests = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [self._answer(request) for request in requests], schema
                )


def _get_active_pulls(wave: DataFrame) -> DataFrame:
    """The ``pull_id`` of each pull whose pages in this wave are all good, and list at least one workout among them."""
    workouts = when(col("status") == HTTP_OK, parse_page_workouts(col("body")))
    pages = wave.select(
        "pull_id", coalesce(array_size(workouts), lit(-1)).alias("listed")
    )
    goes_on = (F.min("listed") >= 0) & (F.max("listed") > 0)
    return (
        pages.groupBy("pull_id")
        .agg(goes_on.alias("goes_on"))
        .where("goes_on")
        .select("pull_id")
    )


def fetch_workout_histories(
    accounts: DataFrame,
    transport: Transport,
    pulled_at: dt.datetime,
    *,
    connections: int | None = None,
    retry_seconds: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Make one pull per account, and return the count responses and the page responses for ``extract``.

    Each count sizes its account's page requests. They go out in growing waves, and a pull goes on unless a wave holds a
    bad page or lists no workout at all, so a wildly high count ends after one empty wave. A request that fails or is
    cut off is tried once more, unless it was refused for good, and is then kept as it came for extraction to report.
    The wait doubles while requests keep failing. ``pulled_at`` is in UTC. ``connections`` limits the requests in
    flight, and defaults to the cluster's cores.
    """
    accounts = (
        enforce_schema(accounts, ACCOUNTS)
        .groupBy("athlete_id")
        .agg(F.min("access_key").alias("access_key"))
    )
    client = _Client(transport, retry_seconds)
    tasks = connections or accounts.sparkSession.sparkContext.defaultParallelism

    def send(requests: DataFrame) -> DataFrame:
        # Ranges give every task equally many requests, in the order in which a client would page through them.
        return materialize(
            requests.select("pull_id", "page", *ACCOUNTS.names)
            .repartitionByRange(tasks, "athlete_id", "page")
            .sortWithinPartitions("athlete_id", "page")
            .mapInArrow(client.answer_all, _RESPONSE_SCHEMA)
        )

    moment = lit(pulled_at.isoformat()).cast("timestamp_ntz")
    pulls = accounts.withColumns(
        {"pull_id": xxhash64("athlete_id", moment), "page": lit(None).cast("int")}
    )
    counts = enforce_schema(send(pulls).withColumn("pulled_at", moment), API_COUNTS)
    unfinished = (
        parse_pull_counts(counts)
        .where(col("expected_pages") > 0)
        .join(accounts, "athlete_id")
    )
    waves, done, last = [], 0, _FIRST_WAVE_PAGES
    while not waves or not unfinished.isEmpty():
        waves.append(
            send(
                explode_page_numbers(
                    unfinished, least("expected_pages", lit(last))
                ).where(col("page") > done)
            )
        )
        unfinished = unfinished.where(col("expected_pages") > last)
        unfinished = materialize(
            unfinished.join(
                _get_active_pulls(waves[-1].join(unfinished, "pull_id", "semi")),
                "pull_id",
            )
        )
        done, last = last, last * _WAVE_GROWTH
    return counts, enforce_schema(reduce(DataFrame.unionByName, waves), API_PAGES)
