"""Tests for concurrency, timeouts and retries in fetch_by_key, using stub lookups that run in the Spark task."""

import asyncio
import json
import time

from tallyhouse.operators.fetch import CallFailed, FetchPolicy, fetch_by_key
from tests.support.comparison import assert_same_rows


def test_calls_run_concurrently_up_to_max_in_flight(spark):
    async def lookup(request, attempt):
        start_time = time.time()
        await asyncio.sleep(0.03)
        return json.dumps([start_time, time.time()])

    results = fetch_by_key(spark.range(300), "id", lookup).collect()
    intervals = [json.loads(result.body) for result in results]
    in_flight = [
        sum(start <= timestamp < end for start, end in intervals)
        for timestamp, _ in intervals
    ]
    assert len(intervals) == 300
    assert 2 <= max(in_flight) <= FetchPolicy.max_in_flight


def test_failures_are_isolated_per_key(spark):
    async def lookup(request, attempt):
        match request["id"]:
            case 1 if attempt < 3:
                raise CallFailed("busy")
            case 2:
                await asyncio.sleep(60)
            case 3:
                raise CallFailed(f"refused call {attempt}")
            case 4:
                raise KeyError("unknown")
            case 5:
                return None
        return "record"

    policy = FetchPolicy(timeout=0.2, retry_waits=(0.01, 0.02))
    assert_same_rows(
        fetch_by_key(spark.range(6), "id", lookup, policy),
        [
            (0, True, 1, None, "record"),
            (1, True, 3, None, "record"),
            (2, False, 3, "timeout", None),
            (3, False, 3, "refused call 3", None),
            (4, False, 3, "KeyError: 'unknown'", None),
            (5, True, 1, None, None),
        ],
    )


def _record_call_times(spark, error, policy):
    """Fail the first two attempts for each of five keys and return all three timestamps per key."""
    call_times = {}

    async def lookup(request, attempt):
        call_times.setdefault(request["id"], []).append(time.monotonic())
        if attempt < 3:
            raise error
        return json.dumps(call_times[request["id"]])

    results = fetch_by_key(spark.range(5), "id", lookup, policy).collect()
    return [json.loads(result.body) for result in results]


def test_retry_backoff_releases_concurrency_slot(spark):
    policy = FetchPolicy(max_in_flight=1, retry_waits=(0.3, 0.6))
    call_times = _record_call_times(spark, ConnectionError(), policy)
    assert all(
        second - first > 0.29 and third - second > 0.59
        for first, second, third in call_times
    )
    assert max(first for first, _, _ in call_times) < min(
        second for _, second, _ in call_times
    )


def test_timeouts_can_be_retried_without_backoff(spark):
    policy = FetchPolicy(retry_waits=(30, 30), wait_after_timeout=False)
    assert all(
        third - first < 10
        for first, _, third in _record_call_times(spark, TimeoutError(), policy)
    )
