"""Test polling through the real HTTP client, with a mock socket so that no port is opened."""

import io
import json
import time
from datetime import UTC, datetime
from http.client import HTTPConnection, parse_headers
from threading import Barrier
from urllib.request import HTTPHandler, ProxyHandler, build_opener

import pytest

from quotemill.runtime import create_small_dataframe
from quotemill.sources.replay import record_responses, replay_responses
from quotemill.sources.tables import read_table
from tests.compare import assert_results_equal


def make_mock_opener(
    responses: dict[str, bytes | Exception | list], concurrency: int = 1
):
    """Return a factory for URL openers that serve mock responses by path.

    Unlisted paths echo the request and its timeout as JSON. A list holds one response per
    attempt. Requests block until ``concurrency`` of them are in flight.
    """

    def make_opener():
        barrier = Barrier(concurrency, timeout=20)

        class MockConnection(HTTPConnection):
            def send(self, request):
                lines = io.BytesIO(request)
                path = lines.readline().split()[1].decode().partition("?")[0]
                payload = {
                    "id": "echo",
                    "request": request.decode(),
                    "timeout": self.timeout,
                }
                echo_body = json.dumps(
                    [payload] if path.endswith("markets") else payload
                ).encode()
                self.answer = responses.get(
                    path, b"HTTP/1.0 200 OK\r\n\r\n" + echo_body
                )
                if isinstance(self.answer, list):
                    self.answer = self.answer[
                        int(parse_headers(lines)["X-Attempt"]) - 1
                    ]
                self.sock = self
                barrier.wait()
                if isinstance(self.answer, Exception):
                    raise self.answer

            def makefile(self, mode):
                return io.BytesIO(self.answer)

            def close(self):
                self.sock = None

        class MockHandler(HTTPHandler):
            def http_open(self, request):
                return self.do_open(MockConnection, request)

        return build_opener(ProxyHandler({}), MockHandler)

    return make_opener


def now():
    return datetime.now(UTC).replace(tzinfo=None)


def test_record_and_replay_round_trips_responses(spark, tmp_path, awkward_tables):
    responses = read_table(spark, awkward_tables, "api_responses")
    recording_dir = tmp_path / "recording"
    record_responses(responses, str(recording_dir))
    assert_results_equal(
        replay_responses(spark, str(recording_dir)), responses.distinct()
    )
    # Simulate a truncated JSON line.
    (recording_dir / "damaged.json").write_text('{"load_id": 1, "endp')
    with pytest.raises(Exception, match="damaged"):
        replay_responses(spark, str(recording_dir)).collect()
