"""Per-key lookups against a slow, unreliable remote source, with retries and bounded concurrency."""

import asyncio
import math
from collections.abc import Awaitable, Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.operators.rows import get_unique_column_name
from tallyhouse.sources.folders import PartitionedTable
from tallyhouse.workspace import materialize, ship_package

# A lookup takes the request row and the 1-based attempt number for its key, and returns the
# response body or raises. It must be idempotent, because Spark reruns the tasks of a lost
# executor.
LookupFn = Callable[[Mapping[str, Any], int], Awaitable[str | None]]

_RESULT_FIELDS = [
    StructField("ok", BooleanType()),
    StructField("attempts", IntegerType()),
    StructField("reason", StringType()),
    StructField("body", StringType()),
]


class CallFailed(Exception):
    """Raised by a lookup to fail a call with a custom reason, such as ``http_503``."""


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, timeout, retry and checkpoint settings.

    Attributes:
        max_in_flight: The maximum number of concurrent calls across the cluster.
        timeout: The timeout per call, in seconds.
        retry_waits: The backoff before each retry, in seconds. A key in backoff does not count
            against the concurrency limit.
        wait_after_timeout: If false, a call that timed out is retried immediately.
        bucket_keys: The approximate number of keys per checkpoint in
            :func:`fetch_with_checkpoints`.
    """

    max_in_flight: int = 10
    timeout: float = 3.0
    retry_waits: Sequence[float] = (1.0, 2.0)
    wait_after_timeout: bool = True
    bucket_keys: int = 250_000

    def __post_init__(self) -> None:
        if self.max_in_flight < 1:
            raise ValueError("max_in_flight must be at least 1")


def fetch_by_key(
    requests: DataFrame, key: str, lookup: LookupFn, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Call ``lookup`` for every request until it succeeds or the retries are exhausted.

    The result has ``key``, ``ok``, ``attempts``, the ``reason`` for the last failure and the
    ``body`` on success. Failures are isolated per key. If the requests have ``attempts`` from an
    earlier run, the count continues from there. Every action on the result repeats the calls, so
    materialize it before reusing it.
    """
    # Tasks cannot share a counter, so split the concurrency limit across a fixed number of tasks.
    num_cores = requests.sparkSession.sparkContext.defaultParallelism
    workers_per_task = math.ceil(policy.max_in_flight / num_cores)
    num_tasks = policy.max_in_flight // workers_per_task

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = [pa.bool_(), pa.int32(), pa.string(), pa.string()]
        column_names = [key, *(field.name for field in _RESULT_FIELDS)]
        with asyncio.Runner() as runner:
            # A blocking call cannot be cancelled, so its thread must count against the limit too.
            runner.get_loop().set_default_executor(ThreadPoolExecutor(workers_per_task))
            for batch in filter(len, batches):
                results = runner.run(
                    _drain_request_queue(
                        batch.to_pylist(), lookup, policy, workers_per_task
                    )
                )
                columns = map(pa.array, zip(*results), arrow_types)
                yield pa.record_batch([batch.column(key), *columns], names=column_names)

    ship_package(requests.sparkSession)
    schema = StructType([requests.schema[key], *_RESULT_FIELDS])
    return requests.repartition(num_tasks, key).mapInArrow(fetch_batches, schema)


def fetch_with_checkpoints(
    requests: DataFrame,
    key: str,
    lookup: LookupFn,
    folder: str,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Run :func:`fetch_by_key` on one hash bucket of keys at a time, writing each to ``folder``.

    A rerun after an interruption fetches only the incomplete buckets. The concurrency limit
    applies throughout, and a retried task repeats at most its partition of one bucket.
    """
    checkpoints = PartitionedTable(requests.sparkSession, folder, "bucket")
    completed = checkpoints.completed()
    num_buckets = (
        int(completed[0].partition("of")[2])
        if completed
        else 1 + requests.count() // policy.bucket_keys
    )
    bucket_column = get_unique_column_name("bucket", requests)
    bucketed_df = requests.withColumn(
        bucket_column, F.pmod(F.xxhash64(key), F.lit(num_buckets))
    )
    if num_buckets > 1:
        bucketed_df = materialize(
            bucketed_df.hint("rebalance", bucket_column), by=bucket_column
        )
    bucket_names = [f"{bucket_id}of{num_buckets}" for bucket_id in range(num_buckets)]
    for bucket_id, bucket_name in enumerate(bucket_names):
        if bucket_name not in completed:
            pending_df = bucketed_df.where(F.col(bucket_column) == bucket_id).drop(
                bucket_column
            )
            checkpoints.write(
                bucket_name, fetch_by_key(pending_df, key, lookup, policy)
            )
    return checkpoints.read(bucket_names).drop("bucket")


async def _drain_request_queue(
    requests: list[dict[str, Any]],
    lookup: LookupFn,
    policy: FetchPolicy,
    num_workers: int,
) -> list[tuple]:
    """Process queued requests with ``num_workers`` workers, requeueing retries after a backoff."""
    loop = asyncio.get_running_loop()
    results: dict[int, tuple] = {}
    queue: asyncio.Queue[tuple[int, int] | None] = asyncio.Queue()
    for index in range(len(requests)):
        queue.put_nowait((index, 0))

    async def run_worker() -> None:
        while (item := await queue.get()) is not None:
            index, retries = item
            attempt = (requests[index].get("attempts") or 0) + retries + 1
            reason, body = await _call_with_timeout(
                lookup, requests[index], attempt, policy.timeout
            )
            if reason is not None and retries < len(policy.retry_waits):
                should_back_off = policy.wait_after_timeout or reason != "timeout"
                delay = policy.retry_waits[retries] if should_back_off else 0
                loop.call_later(delay, queue.put_nowait, (index, retries + 1))
                continue
            results[index] = (reason is None, attempt, reason, body)
            if len(results) == len(requests):
                for _ in range(num_workers):
                    queue.put_nowait(None)

    await asyncio.gather(*(run_worker() for _ in range(num_workers)))
    return [results[index] for index in range(len(requests))]


async def _call_with_timeout(
    lookup: LookupFn, request: Mapping[str, Any], attempt: int, timeout: float
) -> tuple[str | None, str | None]:
    """Call ``lookup`` once and return ``(None, body)`` on success or ``(reason, None)`` on failure."""
    try:
        return None, await asyncio.wait_for(lookup(request, attempt), timeout)
    except TimeoutError:
        return "timeout", None
    except CallFailed as failure:
        return str(failure), None
    except Exception as error:
        return f"{type(error).__name__}: {error}", None
