import gc
import hashlib
import io
import threading
from pathlib import Path

import pyarrow as pa
import pytest
import requests
from pyspark.sql.functions import array, col, length, lit, lpad, right

from millrace.plans.air_quality.jobs import fetch_responses
from millrace.sources.http import HttpResponse, HttpTransport, fetch, fetch_json
from millrace.sources.landing import land_files, read_landed_files
from tests.support import assert_rows_equal, day, make_df


def test_fetch_json_stops_on_success_or_when_retries_are_exhausted(spark):
    # The responses are synthetic test data.
    responses_by_url = {
        "at once": [HttpResponse(200, "{}"), HttpResponse(500, "unseen")],
        "at last": [
            HttpResponse(None, None),
            HttpResponse(200, '{"a": NaN}'),
            HttpResponse(302, '{"a": 1}'),
        ],
        "too late": [
            HttpResponse(200, "[]"),
            HttpResponse(200, "{"),
            HttpResponse(404, "{}"),
            HttpResponse(200, "{}"),
        ],
        "runs out": [HttpResponse(503, "busy"), None],
    }
    responses = fetch_json(
        make_df(spark, "url string", [(url,) for url in responses_by_url]),
        "a int",
        lambda request, attempt: responses_by_url[request["url"]][attempt - 1],
        retries=2,
    )
    assert_rows_equal(
        responses.select("url", "tries", "succeeded", "http_status", "decoded.a"),
        [
            ("at once", 1, True, 200, None),
            ("at last", 3, True, 302, 1),
            ("too late", 3, False, 404, None),
            ("runs out", 1, False, 503, None),
        ],
    )


def test_retry_delays_overlap_across_failing_requests(spark):
    class FakeFailingTransport:
        """Fake transport and clock that returns the simulated time as the response body."""

        retry_delay_s, now = 60, 0

        def __call__(self, request, attempt):
            return HttpResponse(200 if request["id"] == 100 else 503, str(self.now))

        def monotonic(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

    transport = FakeFailingTransport()
    responses = fetch(
        spark.range(101), transport, retries=3, connections=1, clock=transport
    )
    assert_rows_equal(
        responses.select("tries", "body"), [(4, "180")] * 100 + [(1, "0")]
    )


def test_task_sends_requests_concurrently(spark):
    barriers = {}

    def respond_in_pairs(request, attempt):
        barriers.setdefault(attempt, threading.Barrier(2, timeout=30)).wait()
        return HttpResponse(200, "")

    cores = spark.sparkContext.defaultParallelism
    responses = fetch(
        spark.range(2 * cores, numPartitions=1), respond_in_pairs, connections=2 * cores
    )
    assert responses.filter("succeeded").count() == 2 * cores


def test_large_responses_are_matched_to_their_requests(spark):
    responses = fetch(
        spark.range(7),
        lambda request, _: HttpResponse(200, str(request["id"]) * 6_000_000),
        connections=1,
    )
    result = responses.select("id", length("body"), right("body", lit(1)))
    assert_rows_equal(result, [(i, 6_000_000, str(i)) for i in range(7)])


def make_large_requests_df(spark):
    return spark.range(60).select(
        col("id").alias("location_id"),
        lit(day(1)).alias("logical_date"),
        array(lpad("id", 500_000, " ")).alias("padding"),
    )


def test_task_limits_large_requests_buffered_in_memory(spark):
    def count_buffered_requests(request, _):
        records = [obj for obj in gc.get_objects() if type(obj) is dict]
        buffered_count = sum(
            "padding" in record and "location_id" in record for record in records
        )
        return HttpResponse(
            200, request["padding"][0].strip(), response_id=buffered_count
        )

    responses = fetch(
        make_large_requests_df(spark), count_buffered_requests, connections=1
    )
    result = responses.select("location_id", "body", col("response_id").between(1, 15))
    assert_rows_equal(result, [(i, str(i), True) for i in range(60)])


def test_fetch_responses_limits_arrow_batch_size_for_large_requests(spark, tmp_path):
    def measure_batch_size(request, _):
        batches = [obj for obj in gc.get_objects() if type(obj) is pa.RecordBatch]
        max_batch_rows = max(
            len(batch) for batch in batches if "padding" in batch.column_names
        )
        return HttpResponse(200, "{}", response_id=max_batch_rows)

    responses = fetch_responses(
        make_large_requests_df(spark), measure_batch_size, str(tmp_path), connections=1
    )
    assert responses.filter("succeeded AND response_id <= 15").count() == 60


class StubHttpAdapter(requests.adapters.BaseAdapter):
    """Simulate HTTP responses and timeouts without network access."""

    def send(self, request, timeout, **_):
        if "slow" in request.url:
            raise requests.Timeout
        response = requests.Response()
        response.status_code, response.raw = 200, io.BytesIO(
            f"\ufeffé in {timeout}s".encode()
        )
        return response


def test_http_transport_decodes_utf8_and_handles_timeout():
    transport = HttpTransport(timeout_s=5, retry_delay_s=0)
    transport.session.mount("https://", StubHttpAdapter())
    assert transport({"url": "https://files.example/a"}, 1)[:2] == (
        200,
        "\ufeffé in 5s",
    )
    assert transport({"url": "https://files.example/slow"}, 2)[:2] == (None, None)


def test_http_transport_runs_in_spark_tasks(spark):
    responses = fetch(
        make_df(spark, "url string", [("not an address",)]),
        HttpTransport(retry_delay_s=0),
        retries=1,
    )
    assert_rows_equal(responses.select("tries", "succeeded"), [(2, False)])


def test_landed_files_round_trip_byte_for_byte(spark, tmp_path):
    landing_dir = str(tmp_path / "new folder é")
    files = [
        ("run=1:2+3/a b%20.csv", "\ufeffa\r\n🚚"),
        ("b.csv.gz", "plain"),
        ("empty", ""),
        ("failed", None),
    ]
    landed = land_files(
        make_df(spark, "name string, body string", files), landing_dir, col("name")
    )
    for row in landed.collect():
        body = dict(files)[row.name]
        if body is None:
            assert row[1:] == (None, None, None)
            continue
        content = Path(row.landed_path).read_bytes()
        assert content == body.encode()
        assert (row.size_bytes, row.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
    assert_rows_equal(
        read_landed_files(landed, landing_dir).select("name", "body"), files[:3]
    )


def test_land_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="would leave the landing folder"):
        land_files(
            make_df(spark, "body string", [("x",)]), str(tmp_path), lit("../x")
        ).collect()
