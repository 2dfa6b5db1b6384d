"""Transports for sending requests to the ad platform. Only the transport holds the base URL and access token."""

import json
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from touchledger.storage import folders
from touchledger.storage.task_files import TaskFolder


class Request(NamedTuple):
    path: str
    body: str
    batch_no: int


class Response(NamedTuple):
    status: int
    body: str


# Called on the executors, once per batch. An exception fails only that batch.
Transport = Callable[[Request], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Posts to `base_url`, adding the access token at send time and redacting it from responses and errors."""

    base_url: str
    access_token: str = field(repr=False)
    timeout_s: float = 30

    def __post_init__(self):
        if not self.access_token:
            raise ValueError("an access token is required")

    def __call__(self, request: Request) -> Response:
        body = json.dumps(
            {"access_token": self.access_token, **json.loads(request.body)}
        ).encode()
        url = f"{self.base_url.rstrip('/')}/{request.path}"
        http_request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        try:
            response = urllib.request.urlopen(http_request, timeout=self.timeout_s)
        except urllib.error.HTTPError as http_error:
            response = http_error
        except OSError as error:
            raise ConnectionError(self._redacted(str(error))) from None
        with response:
            return Response(
                response.status,
                self._redacted(response.read().decode(errors="replace")),
            )

    def _redacted(self, text: str) -> str:
        return text.replace(self.access_token, "[token]")


@dataclass(frozen=True)
class DryRunTransport:
    """Returns simulated responses in-process, so no data leaves the cluster during a dry run.

    With `failing`, two in every ten batches fail: one with an HTTP error status and one with an error in the body.
    With `inbox`, a fully qualified folder path, each call is recorded there for `get_dry_run_calls` to read.
    """

    failing: bool = False
    inbox: str | None = None

    def __call__(self, request: Request) -> Response:
        if self.inbox:
            TaskFolder(self.inbox).write(
                f"{uuid.uuid4().hex}.json", json.dumps(request._asdict()).encode()
            )
        if self.failing and request.batch_no % 10 == 2:
            return Response(500, "")
        if self.failing and request.batch_no % 10 == 7:
            return Response(
                200, '{"error": {"message": "Refused in a dry run", "code": 100}}'
            )
        return Response(200, "{}")


def get_dry_run_calls(spark: SparkSession, transport: DryRunTransport) -> DataFrame:
    """Return one row per call recorded by the dry-run transport, independently of the ledger."""
    folders.make_folder(spark, transport.inbox)
    return spark.read.schema("path string, body string, batch_no long").json(
        transport.inbox
    )
