"""Test API ingestion and the reporting of unreadable responses. All access keys and URLs are fake."""

import io
import json
import sys
import urllib.error
import urllib.request
import urllib.response
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from liftledger import cli
from liftledger.operators.pulls import audit_pulls
from liftledger.schemas import API_COUNTS, API_PAGES
from liftledger.sources import api
from liftledger.sources.api import ACCOUNTS, HttpTransport, fetch_workout_histories
from liftledger.sources.datasets import read_responses
from tests.support import (
    make_bench_workout,
    make_count_response,
    make_df,
    make_page_response,
    rows,
    time,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKOUT_COUNTS_BY_ACCESS_KEY = {
    "empty": 0,
    "ten": 10,
    "eleven": 11,
    "flaky": 12,
    "broken": 25,
    "unreachable": 5,
    "cut": 1,
}


class ScriptedTransport:
    """Fake API transport that selects a failure mode by access key and writes a marker file per request."""

    def __init__(self, log_dir):
        self.log = str(log_dir)

    def _respond(self, key, page, payload):
        is_first_attempt = not any(Path(self.log).glob(f"{key}.{page}.*"))
        Path(self.log, f"{key}.{page}.{uuid.uuid4().hex}").touch()
        if key == "unreachable":
            raise TimeoutError(f"no answer for {key}")
        status = (
            503
            if (key == "flaky" and is_first_attempt) or (key, page) == ("broken", 2)
            else 200
        )
        body = json.dumps(payload)
        return status, body[:-1] if key == "cut" and is_first_attempt else body

    def count(self, key):
        return self._respond(
            key, "count", {"workout_count": WORKOUT_COUNTS_BY_ACCESS_KEY[key]}
        )

    def page(self, key, page):
        workout_ids = range(WORKOUT_COUNTS_BY_ACCESS_KEY[key])[(page - 1) * 10 :][:10]
        return self._respond(
            key,
            page,
            {"workouts": [{"id": str(workout_id)} for workout_id in workout_ids]},
        )


@pytest.fixture
def accounts(spark):
    records = [
        {"athlete_id": index, "access_key": key}
        for index, key in enumerate(WORKOUT_COUNTS_BY_ACCESS_KEY)
    ]
    return make_df(spark, records + records[:2], ACCOUNTS)


def test_responses_do_not_leak_access_keys(accounts, tmp_path):
    responses = fetch_workout_histories(
        accounts, ScriptedTransport(tmp_path), time("2025-02-01"), retry_seconds=0
    )
    assert not any(
        key in repr(rows(response))
        for response in responses
        for key in ("flaky", "unreachable")
    )


def test_fetch_command_writes_responses(
    spark, accounts, tmp_path, location, monkeypatch
):
    monkeypatch.setattr(cli, "HttpTransport", ScriptedTransport)
    accounts.where("access_key = 'eleven'").write.parquet(str(tmp_path / "accounts"))
    cli.main(
        [
            "fetch",
            str(tmp_path / "accounts"),
            str(tmp_path),
            location,
            "--connections",
            "2",
        ],
        spark,
    )
    assert rows(
        audit_pulls(*read_responses(spark, location)), "pages_read", "outcome"
    ) == [(2, "complete")]


def test_http_requests(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, request.get_header("Api-key"), timeout))
        if "count" in request.full_url:
            return urllib.response.addinfourl(
                io.BytesIO(b"{}"), {}, request.full_url, 200
            )
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://api.invalid/v1/", timeout_seconds=5)
    assert [transport.count("k"), transport.page("k", 3)] == [
        (200, "{}"),
        (429, "later"),
    ]
    assert sent_requests == [
        ("https://api.invalid/v1/workouts/count", "k", 5),
        ("https://api.invalid/v1/workouts?page=3&pageSize=10", "k", 5),
    ]


@pytest.mark.parametrize(
    ("header", "waits"),
    [("7", [7]), ("Fri, 31 Dec 2999 23:59:59 GMT", [60]), ("soon", [])],
)
def test_retry_after_is_honoured(monkeypatch, header, waits):
    def raise_rate_limit_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {"Retry-After": header},
            io.BytesIO(),
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_rate_limit_error)
    monkeypatch.setattr(
        api,
        "time",
        SimpleNamespace(sleep=(sleep_calls := []).append, time=api.time.time),
    )
    assert HttpTransport("https://api.invalid", max_wait_seconds=60).count("k") == (
        429,
        "",
    )
    assert sleep_calls == waits


def test_backs_off_exponentially_and_does_not_retry_permanent_errors(monkeypatch):
    statuses = [503] * 6 + [401, 404, 429, 200]
    monkeypatch.setattr(api, "time", SimpleNamespace(sleep=(sleep_calls := []).append))
    client = api._Client(
        SimpleNamespace(count=lambda key: (statuses.pop(0), "{}")), retry_seconds=1
    )
    final_statuses = [
        client._answer({"access_key": "k", "page": None})["status"] for _ in range(6)
    ]
    assert (final_statuses, sleep_calls) == (
        [503, 503, 503, 401, 404, 200],
        [1, 2, 4, 1],
    )


def test_pagination_stops_early_on_inflated_count_but_completes_long_history(accounts):
    def fetch_page(key, page_number):
        return 200, json.dumps(
            {
                "workouts": [{"id": str(page_number)}]
                * (key == "ten" or page_number == 1)
            }
        )

    counts = {"ten": 2_345, "eleven": 10**12}
    transport = SimpleNamespace(
        count=lambda key: (200, json.dumps({"workout_count": counts.get(key, 0)})),
        page=fetch_page,
    )
    _, pages_df = fetch_workout_histories(accounts, transport, time("2025-02-01"))
    page_stats_df = (
        pages_df.groupBy("pull_id").agg(F.count("*"), F.max("page")).drop("pull_id")
    )
    assert sorted(page_stats_df.collect()) == [(235, 235), (2_000, 2_000)]


def test_pagination_continues_after_empty_page_but_stops_after_bad_page_or_empty_batch(
    accounts,
):
    def fetch_page(key, page_number):
        if page_number == 7 and key in ("broken", "cut"):
            return (404, '{"workouts": []}') if key == "broken" else (200, "{}")
        return 200, json.dumps(
            {
                "workouts": [{"id": str(page_number)}]
                * (key != "empty" and page_number != 200)
            }
        )

    transport = SimpleNamespace(
        count=lambda key: (200, '{"workout_count": 2345}'), page=fetch_page
    )
    selected_accounts_df = accounts.where(
        col("access_key").isin("empty", "ten", "broken", "cut")
    )
    counts_df, pages_df = fetch_workout_histories(
        selected_accounts_df, transport, time("2025-02-01")
    )
    page_counts_df = pages_df.join(counts_df, "pull_id").groupBy("athlete_id").count()
    assert rows(page_counts_df) == [(0, 200), (1, 235), (4, 200), (6, 200)]


def test_audit_reports_every_pull_outcome(spark):
    reported_counts = {1: 11, 2: 21, 3: 1, 4: 1, 5: 2, 6: 10**15, 7: 0}
    counts = [
        *(
            make_count_response(pull_id, count)
            for pull_id, count in reported_counts.items()
        ),
        make_count_response(8, 1, status=401),
    ]
    workout = make_bench_workout("w")
    full_page = [make_bench_workout(str(index)) for index in range(10)]
    pages = [
        *[make_page_response(1, 1, *full_page), make_page_response(1, 2, workout)] * 2,
        make_page_response(2, 1),
        make_page_response(2, 3, workout),
        make_page_response(3, 1, workout, status=429),
        make_page_response(4, 1, body="{}"),
        make_page_response(5, 1, workout, workout),
        make_page_response(6, 1, workout),
        make_page_response(7, 1, workout),
        make_page_response(8, 1, workout),
    ]
    audit_df = audit_pulls(
        make_df(spark, counts, API_COUNTS), make_df(spark, pages, API_PAGES)
    )
    assert rows(audit_df, "pull_id", "pages_read", "workouts_read", "outcome") == [
        (1, 2, 11, "complete"),
        (2, 1, 0, "page_missing"),
        (3, 0, 0, "page_failed"),
        (4, 0, 0, "page_unreadable"),
        (5, 1, 2, "count_mismatch"),
        (6, 1, 1, "page_missing"),
        (7, 0, 0, "complete"),
        (8, 0, 0, "count_failed"),
    ]
