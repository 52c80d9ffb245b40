"""Call an external service from the executors."""

import codecs
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a method, a URL and an optional request body. Returns the reply body, as a string or in chunks, or raises.
Transport = Callable[[str, str, str | None], str | Iterable[str]]

# SOAP action for each work-order service endpoint, keyed by the last URL path segment.
SOAP_ACTIONS = {"getjpi": "GetJPI", "setjpi": "SetJPI"}
_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport that streams each reply. XML request bodies are sent as SOAP, all others as JSON."""

    timeout_seconds: float = 10.0

    def __call__(self, method: str, url: str, body: str | None) -> Iterator[str]:
        headers = {"Content-Type": "application/json"} if body else {}
        if body and body.startswith("<"):
            action = SOAP_ACTIONS.get(url.rpartition("/")[2], "")
            headers = {
                "Content-Type": "text/xml; charset=utf-8",
                "SOAPAction": f'"{action}"',
            }
        request = Request(url, body.encode() if body else None, headers, method=method)
        try:
            return _decode_chunks(urlopen(request, timeout=self.timeout_seconds))
        except HTTPError as error:
            raise OSError(f"HTTP {error.code}") from error


def _decode_chunks(reply: BinaryIO) -> Iterator[str]:
    with reply:
        yield from codecs.iterdecode(
            iter(partial(reply.read, _CHUNK_BYTES), b""), "utf-8", "replace"
        )
        if getattr(reply, "length", None):
            raise ConnectionError("the reply broke off")


def iter_chunks(reply: str | Iterable[str] | None) -> Iterator[str]:
    return iter([reply] if isinstance(reply, str) else reply or ())


def call_service(
    requests_df: DataFrame, transport: Transport, connections: int
) -> DataFrame:
    """Send each row's ``method``, ``url`` and optional ``body``; return the rows with ``body`` and ``error``.

    A failed call returns an empty body and the error message. At most ``connections`` calls run
    concurrently. Re-evaluating the result or retrying a task repeats the calls, so write it only once.
    """
    passthrough_df = requests_df.drop("method", "url", "body")
    passthrough_columns = passthrough_df.columns

    def send_request(method: str, url: str, body: str | None) -> tuple[str, str | None]:
        try:
            return "".join(iter_chunks(transport(method, url, body))), None
        except Exception as error:
            return "", str(error) or type(error).__name__

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = list(
                map(
                    send_request,
                    *(batch[name].to_pylist() for name in ("method", "url", "body")),
                )
            )
            output_batch = batch.select(passthrough_columns)
            for index, name in enumerate(("body", "error")):
                output_batch = output_batch.append_column(
                    name, pa.array([reply[index] for reply in replies], pa.string())
                )
            yield output_batch

    if "body" not in requests_df.columns:
        requests_df = requests_df.withColumn("body", lit(None).cast("string"))
    schema = (
        StructType(list(passthrough_df.schema))
        .add("body", "string")
        .add("error", "string")
    )
    return requests_df.repartition(connections, "url", "body").mapInArrow(
        send_batches, schema
    )
