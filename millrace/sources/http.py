"""Send a DataFrame of HTTP requests from the executors."""

from __future__ import annotations

import datetime as dt
import json
import time
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
import requests as http_client
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, from_json, sort_array, struct, when

from millrace.functions.columns import quote_identifiers
from millrace.operators.ranking import top_n_per_group
from millrace.sources.bodies import Row, with_bodies

SUCCESS_STATUSES = range(200, 400)

_CONNECTIONS_PER_CORE = 4
# Backpressure limit: a task starts no new requests while this many are queued for retry.
_MAX_PENDING_REQUESTS = 10_000

_OUTCOME_SCHEMA = pa.schema(
    {
        "tries": pa.int32(),
        "succeeded": pa.bool_(),
        "response_id": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


class HttpResponse(NamedTuple):
    """The result of one request attempt. A timed-out attempt has no status or body."""

    http_status: int | None
    body: str | None
    fetched_at: dt.datetime | None = None
    response_id: int | None = None


# Takes a request row and a 1-based attempt number. Returns None if no attempt can be made.
# An optional ``retry_delay_s`` attribute sets the minimum delay between a failure and its retry.
Transport = Callable[[Mapping[str, Any], int], HttpResponse | None]


@dataclass
class HttpTransport:
    """Sends GET to each request's ``url``, reusing connections within a task."""

    timeout_s: float = 30
    retry_delay_s: float = 60
    session: http_client.Session = field(default_factory=http_client.Session)

    def __call__(self, request: Mapping[str, Any], try_no: int) -> HttpResponse:
        sent_at = dt.datetime.now(dt.UTC)
        try:
            response = self.session.get(request["url"], timeout=self.timeout_s)
        except http_client.RequestException:
            return HttpResponse(None, None, sent_at)
        if "charset" not in response.headers.get("content-type", "").lower():
            response.encoding = "utf-8"
        return HttpResponse(response.status_code, response.text, sent_at)


def replay_transport(request: Mapping[str, Any], try_no: int) -> HttpResponse | None:
    """Replay this attempt's response from the ``recording`` built by ``build_replay_requests``."""
    recording = request["recording"]
    return HttpResponse(**recording[try_no - 1]) if try_no <= len(recording) else None


def build_replay_requests(
    responses_df: DataFrame, keys: Sequence[str], max_attempts: int
) -> DataFrame:
    """Build one request per key, with its first ``max_attempts`` responses in ``recording``."""
    order_by = ["fetched_at", "response_id"]
    response = struct(*order_by, "http_status", "body")
    return (
        top_n_per_group(responses_df, keys, order_by, max_attempts)
        .groupBy(*quote_identifiers(keys))
        .agg(sort_array(collect_list(response)).alias("recording"))
    )


def has_body(answer: HttpResponse) -> bool:
    """Return whether the response has a success status and a body."""
    return answer.http_status in SUCCESS_STATUSES and answer.body is not None


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def has_json_object(answer: HttpResponse) -> bool:
    """Return whether the response succeeded and its body is exactly one strict JSON object."""
    if not has_body(answer):
        return False
    try:
        value = json.loads(
            answer.body, parse_constant=_reject_json_constant, parse_int=float
        )
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict)


def has_body_expr() -> Column:
    """Return ``has_body`` as a column expression over ``http_status`` and ``body``."""
    is_success = col("http_status").between(SUCCESS_STATUSES[0], SUCCESS_STATUSES[-1])
    return col("http_status").isNotNull() & is_success & col("body").isNotNull()


def _send_with_retries(
    requests: Iterator[Row],
    send: Callable[[Row], tuple[Row, bool]],
    threads: int,
    delay: float,
    clock,
) -> Iterator[Row]:
    """Keep up to ``threads`` requests in flight, queuing retries so they do not block others."""
    retry_queue: deque[tuple[float, Row]] = deque()

    def get_next_request() -> Row | None:
        if retry_queue and retry_queue[0][0] <= clock.monotonic():
            return retry_queue.popleft()[1]
        return (
            next(requests, None) if len(retry_queue) < _MAX_PENDING_REQUESTS else None
        )

    with ThreadPoolExecutor(threads) as pool:
        in_flight = set()
        while True:
            while len(in_flight) < threads and (request := get_next_request()):
                in_flight.add(pool.submit(send, request))
            if in_flight:
                completed, in_flight = wait(in_flight, return_when=FIRST_COMPLETED)
                for request, is_final in (future.result() for future in completed):
                    if is_final:
                        yield request
                    else:
                        retry_queue.append((clock.monotonic() + delay, request))
            elif retry_queue:
                clock.sleep(max(retry_queue[0][0] - clock.monotonic(), 0))
            else:
                return


def fetch(
    requests_df: DataFrame,
    transport: Transport,
    retries: int = 0,
    is_success: Callable[[HttpResponse], bool] = has_body,
    connections: int | None = None,
    clock=time,
) -> DataFrame:
    """Send each request until its response passes ``is_success``, at most ``retries`` + 1 times.

    Adds ``tries``, ``succeeded`` and the last response's fields. Failures and pending retries do
    not block other requests. ``connections`` limits concurrent requests and defaults to four per
    core. ``clock`` provides ``monotonic`` and ``sleep``.

    The result is lazy and every action on it resends the requests, so materialize it first.
    """
    cores = requests_df.sparkSession.sparkContext.defaultParallelism
    connections = connections or cores * _CONNECTIONS_PER_CORE
    num_partitions = min(connections, cores)
    retry_delay = getattr(transport, "retry_delay_s", 0)

    def send(request: Row) -> tuple[Row, bool]:
        try_no = request["tries"] + 1
        if (response := transport(request, try_no)) is None:
            return request, True
        outcome = {
            "tries": try_no,
            "succeeded": is_success(response),
            **response._asdict(),
        }
        return request | outcome, outcome["succeeded"] or try_no > retries

    def send_partition(rows: Iterator[Row]) -> Iterator[Row]:
        requests = (
            row | {"tries": 0, "succeeded": False, "body": None} for row in rows
        )
        return _send_with_retries(
            requests, send, connections // num_partitions, retry_delay, clock
        )

    return with_bodies(
        requests_df.repartition(num_partitions), send_partition, _OUTCOME_SCHEMA
    )


def fetch_json(
    requests_df: DataFrame,
    schema: str,
    transport: Transport,
    retries: int = 0,
    connections: int | None = None,
) -> DataFrame:
    """Run ``fetch`` and parse each successful JSON body into ``decoded`` using ``schema``.

    A truncated or non-JSON body counts as a failure and is retried.
    """
    responses_df = fetch(requests_df, transport, retries, has_json_object, connections)
    return responses_df.withColumn(
        "decoded", when(col("succeeded"), from_json("body", schema))
    )
