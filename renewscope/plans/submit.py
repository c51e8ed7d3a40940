"""Submitting requests to a quoting function with bounded concurrency.

The caller supplies ``send(request_id, body) -> reply``.  Requests are spread
over ``concurrency`` partitions and each task sends its rows one after
another, so at most ``concurrency`` calls are in flight.  A failing call is
recorded in ``error`` and the batch carries on.  Spark may retry a task, so a
request can be sent more than once: the request id is deterministic (see
``stamp_requests``) and the replies should be written out before anything
reads them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = "request_id string, file_name string, response string, error string"


def submit_requests(requests: DataFrame, send: Callable[[str, str], str],
                    concurrency: int = 20) -> DataFrame:
    """Every request with the reply of ``send`` or the error it raised."""
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies, errors = [], []
            for rid, body in zip(pdf["request_id"], pdf["body"]):
                try:
                    replies.append(send(rid, body))
                    errors.append(None)
                except Exception as exc:  # a failed call must not stop the batch
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"request_id": pdf["request_id"], "file_name": pdf["file_name"],
                                "response": replies, "error": errors})
    spread = requests.select("request_id", "file_name", "body") \
        .repartition(concurrency, F.col("request_id"))
    return spread.mapInPandas(call, REPLY_SCHEMA)
