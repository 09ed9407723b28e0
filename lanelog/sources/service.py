"""Client for the remote event services. Each task sends one request per row, sequentially."""

import json
import random
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

OUTCOME = "attempts int, body string, error string"

# Sends a JSON request body and returns the response body, raising OSError on failure.
Transport = Callable[[str], str]


def http_transport(url: str, timeout_s: float = 600) -> Transport:
    """Return a transport that sends POST requests to `url`."""

    def post(request_body: str) -> str:
        headers = {"Content-Type": "application/json", "Accept": "application/json"}
        request = urllib.request.Request(
            url, request_body.encode(), headers, method="POST"
        )
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            return response.read().decode()

    return post


@dataclass(frozen=True)
class ServiceClient:
    """A service client with configurable transport, concurrency and retries.

    A task holds each full response in memory, so for a high-volume service set `window_hours` to
    request shorter time windows instead of whole months.
    """

    transport: Transport
    connections: int = 8
    attempts: int = 4
    first_pause_s: float = 1.0
    window_hours: int | None = None

    def with_answers(self, requests: DataFrame) -> DataFrame:
        """Send each row's `request_body` and add `attempts` and either `body` or `error`.

        Every action on the result resends the requests, so write it out once.
        """

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, request_body in enumerate(batch["request_body"].to_pylist()):
                    attempts, body, error = self.ask(request_body)
                    yield (
                        batch.slice(index, 1)
                        .append_column("attempts", pa.array([attempts], pa.int32()))
                        .append_column("body", pa.array([body], pa.string()))
                        .append_column("error", pa.array([error], pa.string()))
                    )

        schema = StructType([*requests.schema, *StructType.fromDDL(OUTCOME)])
        return requests.repartition(self.connections).mapInArrow(send_requests, schema)

    def ask(self, request_body: str) -> tuple[int, str | None, str | None]:
        """Send a request, retrying on errors or invalid JSON, and return `(attempts, body, error)`.

        Uses exponential backoff with jitter, so tasks that fail together do not retry together.
        """
        error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(
                    self.first_pause_s * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
                )
            try:
                body = self.transport(request_body)
                json.loads(body)
            except (OSError, HTTPException, ValueError) as exc:
                error = f"{type(exc).__name__}: {exc}"
            else:
                return attempt + 1, body, None
        return self.attempts, None, error
