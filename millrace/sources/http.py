"""HTTP extraction on executors.

The request table (one row per endpoint call) is spread over tasks and each task calls
its endpoints inside ``mapInPandas``: network I/O is the work here, so it runs where
Spark schedules it, in parallel, and every request yields one response row - failures
included, with an error text - so a bad endpoint never fails the job.

Secrets are read from environment variables on the executor and never enter a column.
Task retries repeat requests (at-least-once), as any HTTP extraction on retrying
workers does.
"""

from __future__ import annotations

import base64
import collections
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import accept_repeated_keys, is_json

# Functions of this module run on executors; ship them by value so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUPPORTED_METHODS = ("GET", "POST")
DEFAULT_TIMEOUT_S = 30.0

RESPONSE_SCHEMA = (
    "source string, endpoint string, method string, url string, fetched_at timestamp, "
    "status_code bigint, body string, elapsed_ms bigint, ok boolean, error string"
)

# transport(method, url, headers, timeout_s) -> (status_code, body_text)
Transport = Callable[[str, str, dict, float], tuple[int, str]]


def urllib_transport(method: str, url: str, headers: dict, timeout_s: float) -> tuple[int, str]:
    req = urllib.request.Request(url, method=method, headers=headers,
                                 data=b"" if method == "POST" else None)
    try:
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def auth_headers(auth_type: str | None, env_var: str | None, environ=os.environ) -> dict:
    """Credentials from the executor's environment; an unset variable sends no auth."""
    secret = environ.get(env_var) if env_var else None
    if not secret or auth_type in (None, "none"):
        return {}
    if auth_type == "bearer":
        return {"Authorization": f"Bearer {secret}"}
    if auth_type == "api_key":
        return {"X-API-Key": secret}
    if auth_type == "basic":
        return {"Authorization": "Basic " + base64.b64encode(secret.encode()).decode()}
    return {}


def request_url(url: str, params) -> str:
    """Parameters go in the query string, for GET and POST alike."""
    items = list(params.items()) if isinstance(params, dict) else list(params or [])
    return url + ("?" + urllib.parse.urlencode(items) if items else "")


class SlidingWindowLimiter:
    """At most ``limit`` calls per key in any ``window_s`` seconds."""

    def __init__(self, limit: int, window_s: float = 60.0, clock=time.monotonic, sleep=time.sleep):
        self.limit, self.window_s, self.clock, self.sleep = limit, window_s, clock, sleep
        self.calls: dict[str, collections.deque] = collections.defaultdict(collections.deque)

    def acquire(self, key: str) -> None:
        q = self.calls[key]
        while True:
            now = self.clock()
            while q and now - q[0] >= self.window_s:
                q.popleft()
            if len(q) < self.limit:
                q.append(now)
                return
            self.sleep(self.window_s - (now - q[0]))


def _fetch_batches(transport: Transport, timeout_s: float, rate_per_minute: int | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limiter = SlidingWindowLimiter(rate_per_minute) if rate_per_minute else None
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                method = (r.method or "").upper()
                url = request_url(r.url, r.params)
                started = time.time()
                status, body, error = None, None, None
                if method not in SUPPORTED_METHODS:
                    error = f"unsupported method {r.method}"
                else:
                    if limiter:
                        limiter.acquire(r.source)
                    headers = {"Accept": "application/json",
                               **auth_headers(r.auth_type, r.auth_env_var)}
                    try:
                        status, body = transport(method, url, headers, timeout_s)
                        error = f"HTTP {status}" if status >= 400 else None
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                out.append({
                    "source": r.source, "endpoint": r.endpoint, "method": r.method, "url": r.url,
                    "fetched_at": pd.Timestamp(round(started * 1_000_000), unit="us", tz="UTC"),
                    "status_code": status, "body": body,
                    "elapsed_ms": int((time.time() - started) * 1000),
                    "ok": error is None, "error": error,
                })
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])
    return run


def fetch_endpoints(requests: DataFrame, transport: Transport = urllib_transport,
                    timeout_s: float = DEFAULT_TIMEOUT_S, rate_per_minute: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Call each request row once; one response row per request.

    ``ok`` says that the status is below 400 and the whole body is valid JSON.

    ``requests`` carries source, endpoint, method, url, auth_type, auth_env_var and
    params. With ``rate_per_minute`` requests are hash-partitioned by source, so every
    source is throttled by exactly one task's limiter and never exceeds its budget;
    without it they are spread round-robin over all tasks.
    The result should be persisted before reuse: a second action would call again.
    """
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = requests.select("source", "endpoint", "method", "url", "auth_type",
                           F.col("auth_env_var") if "auth_env_var" in requests.columns
                           else F.lit(None).cast("string").alias("auth_env_var"),
                           "params")
    spread = cols.repartition(n, "source") if rate_per_minute else cols.repartition(n)
    accept_repeated_keys(requests.sparkSession)
    answers = spread.mapInPandas(_fetch_batches(transport, timeout_s, rate_per_minute), RESPONSE_SCHEMA)
    error = F.coalesce("error", F.when(~is_json(F.col("body")), F.lit("invalid JSON")))
    return answers.withColumn("error", error).withColumn("ok", F.col("error").isNull())


def requests_with_auth(registry: DataFrame, selected: DataFrame) -> DataFrame:
    """Attach the registry's auth variable name to selected requests."""
    auth = registry.select("source", "endpoint", "auth_env_var").dropDuplicates(["source", "endpoint"])
    return selected.join(auth, ["source", "endpoint"], "left")
