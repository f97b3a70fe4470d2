"""File round trips, raw-table ingestion, profiling, envelopes, exports and HTTP fetching."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import functions as F
from millrace.operators import api
from millrace.plans import api as plans
from millrace.sources import http, sinks


def test_write_envelopes_keeps_outputs_of_failed_endpoints(spark, scratch):
    out = os.path.join(scratch, "envelopes")
    schema = ("source string, endpoint string, response_id bigint, extracted_at timestamp, url string, "
              "record_count bigint, data string")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    first = spark.createDataFrame([("s", "a", 1, t1, "u", 1, '{"v": 1}'), ("s", "b", 2, t1, "u", 2, "[1, 2]")], schema)
    sinks.write_envelopes(first, out)
    second = spark.createDataFrame([("s", "a", 3, t2, "u", 1, '{"v": 3}')], schema)  # b failed this run
    sinks.write_envelopes(second, out)
    lines = {r.endpoint: json.loads(r.value) for r in spark.read.text(out).collect()}
    assert lines["a"]["data"] == {"v": 3}
    assert lines["b"]["data"] == [1, 2] and lines["b"]["record_count"] == 2


def test_latest_envelopes_tie_breaks_on_response_id(spark):
    t = dt.datetime(2024, 1, 1)
    responses = spark.createDataFrame([
        (1, t, "s", "e", "GET", "u", 200, "[1]", 5), (2, t, "s", "e", "GET", "u", 200, "[1, 2]", 5),
        (3, t + dt.timedelta(hours=1), "s", "e", "GET", "u", 500, "oops", 5),
        (4, t + dt.timedelta(hours=2), "s", "e", "GET", "u", 200, "[1, 2", 5),   # truncated body
    ], "response_id bigint, fetched_at timestamp, source string, endpoint string, method string, url string, "
       "status_code bigint, body string, elapsed_ms bigint")
    row = api.latest_envelopes(responses).first()
    assert (row.response_id, row.record_count) == (2, 2)


def test_export_counts_rows_and_columns(spark, scratch):
    df = spark.range(5).withColumn("x", F.lit(1))
    rep = {r.mart: (r.rows_written, r.columns) for r in sinks.export_datasets(spark, {"m": df}, scratch).collect()}
    assert rep == {"m": (5, 2)}
    assert spark.read.parquet(f"{scratch}/m").count() == 5


def test_publish_copies_and_skips_without_deleting(spark, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    spark.range(3).write.parquet(f"{src}/a")
    spark.range(4).write.parquet(f"{src}/b")
    spark.range(9).write.parquet(f"{dst}/b")
    spark.range(1).write.parquet(f"{dst}/only_remote")
    out = {r.name: r.outcome for r in sinks.publish_datasets(spark, ["a", "b", "missing"], src, dst,
                                                              overwrite=False).collect()}
    assert out == {"a": "copied", "b": "skipped", "missing": "failed"}
    assert spark.read.parquet(f"{dst}/b").count() == 9
    assert spark.read.parquet(f"{dst}/only_remote").count() == 1
    sinks.publish_datasets(spark, ["b"], src, dst, overwrite=True)
    assert spark.read.parquet(f"{dst}/b").count() == 4


def test_copies_the_files_that_a_plan_marks(spark, scratch):
    for path, text in (("src/c/new.csv", "a,b"), ("src/c/deep/a file.json", "{}"), ("src/c/kept.csv", "newer"),
                       ("dst/c/kept.csv", "old"), ("dst/c/only_remote.csv", "r")):
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w") as file:
            file.write(text)
    plan = spark.createDataFrame([("c", "new.csv", "copy"), ("c", "deep/a file.json", "copy"), ("c", "kept.csv", "skip"),
                                  ("c", "gone.csv", "copy")], "container string, name string, action string")
    rows = sinks.copy_files(plan, f"{scratch}/src", f"{scratch}/dst", piece=2).collect()
    assert {r.name: (r.outcome, r.bytes, r.size_bytes) for r in rows} == {
        "new.csv": ("copied", 3, 3), "deep/a file.json": ("copied", 2, 2), "kept.csv": ("skipped", None, 3),
        "gone.csv": ("failed", None, None)}
    assert [r.error for r in rows if r.name == "gone.csv"][0].startswith("FileNotFoundError")
    held = {name: open(f"{scratch}/dst/c/{name}").read() for name in ("new.csv", "deep/a file.json", "kept.csv", "only_remote.csv")}
    assert held == {"new.csv": "a,b", "deep/a file.json": "{}", "kept.csv": "old", "only_remote.csv": "r"}


def test_extraction_replaces_only_the_envelopes_of_good_answers(spark, scratch):
    registry = [("s", "list", "https://h", "/list", "GET", True), ("s", "flaky", "https://h", "/flaky", "POST", True),
                ("t", "list", "https://i", "/list", "GET", True), ("t", "drop", "https://i", "/drop", "DELETE", True),
                ("t", "off", "https://i", "/off", "GET", False)]
    (spark.createDataFrame(registry, "source string, endpoint string, base_url string, path string, method string, enabled boolean")
     .select("*", F.lit("none").alias("auth_type"), F.lit(None).cast("string").alias("auth_env_var"),
             F.create_map(F.lit("p"), F.lit("1")).alias("params"))
     .write.parquet(f"{scratch}/api_registry.parquet"))

    # Answers made up for the test. Only the first run has a good one for "flaky".
    def answers(flaky, listed):
        def answer(method, url, headers, timeout_s):
            assert url.endswith("?p=1") and timeout_s == 30
            if isinstance(flaky, Exception) and "flaky" in url:
                raise flaky
            return flaky if "flaky" in url else (200, listed)
        return answer

    runs = [((302, '{"n":\n 1.50, "n": 2}'), "[1, 2]"), ((200, '{"a": NaN}'), "[3]"), ((200, "[1] x"), "[4]"),
            ((400, "[]"), "[5]"), ((204, ""), "[6]"), (TimeoutError("slow"), "[7, 8, 9]")]
    for n, (flaky, listed) in enumerate(runs):
        out = {(r.source, r.endpoint): r for r in
               plans.extract_api_sources(spark, scratch, f"{scratch}/out", answers(flaky, listed)).collect()}
        assert set(out) == {("s", "list"), ("s", "flaky"), ("t", "list"), ("t", "drop")}
        good = out["s", "list"]
        assert (good.url, good.ok, good.record_count, good.error) == ("https://h/list", True, len(json.loads(listed)), None)
        bad = out["s", "flaky"]
        assert (bad.ok, bad.record_count, bad.error is None) == ((True, 1, True) if n == 0 else (False, None, False))
        assert not out["t", "drop"].ok and "DELETE" in out["t", "drop"].error
    lines = [r.value for r in spark.read.text(f"{scratch}/out").select("value").collect()]
    kept = {(r["source"], r["endpoint"]): r for r in map(json.loads, lines)}
    assert len(lines) == len(kept) == 3 and any('"data":{"n":  1.50, "n": 2}}' in line for line in lines)
    assert kept["s", "list"]["data"] == kept["t", "list"]["data"] == [7, 8, 9]
    assert set(kept["s", "flaky"]) == {"extracted_at", "source", "endpoint", "url", "record_count", "data"}


def fake_transport(method, url, headers, timeout_s):
    """Answers made up for the test, by path."""
    if "/fail" in url:
        return 500, "Internal error"
    if "/bad" in url:
        return 200, "{not json"
    return 200, json.dumps({"url": url, "auth": headers.get("Authorization") or headers.get("X-API-Key")})


def test_fetch_isolates_failures(spark, monkeypatch):
    monkeypatch.setenv("MILLRACE_TEST_TOKEN", "t0ken")  # a made-up secret for the test
    requests = spark.createDataFrame([
        ("s", "ok", "GET", "https://h/ok", "bearer", "MILLRACE_TEST_TOKEN", {"page": "1"}),
        ("s", "fail", "GET", "https://h/fail", "none", None, {}),
        ("s", "bad", "POST", "https://h/bad", "none", None, {}),
        ("s", "put", "PUT", "https://h/ok", "none", None, {}),
    ], "source string, endpoint string, method string, url string, auth_type string, auth_env_var string, "
       "params map<string,string>")
    out = {r.endpoint: r for r in http.fetch_endpoints(requests, transport=fake_transport, partitions=2).collect()}
    assert out["ok"].ok and json.loads(out["ok"].body)["url"] == "https://h/ok?page=1"
    assert (out["fail"].ok, out["fail"].status_code, out["fail"].error) == (False, 500, "HTTP 500")
    assert not out["bad"].ok and out["bad"].error.startswith("invalid JSON")
    assert not out["put"].ok and out["put"].status_code is None


def test_auth_headers():
    env = {"T": "abc"}
    assert http.auth_headers("bearer", "T", env) == {"Authorization": "Bearer abc"}
    assert http.auth_headers("api_key", "T", env) == {"X-API-Key": "abc"}
    assert http.auth_headers("basic", "T", env) == {"Authorization": "Basic YWJj"}
    assert http.auth_headers("bearer", "UNSET", env) == {}


def test_sliding_window_limiter_never_exceeds_the_rate():
    clock = {"t": 0.0}
    calls = []

    def sleep(s):
        clock["t"] += s

    lim = http.SlidingWindowLimiter(3, 60.0, clock=lambda: clock["t"], sleep=sleep)
    for _ in range(7):
        lim.acquire("src")
        calls.append(clock["t"])
    for i, t in enumerate(calls):
        assert sum(1 for u in calls if t - 60.0 < u <= t) <= 3, i
    assert calls == [0.0, 0.0, 0.0, 60.0, 60.0, 60.0, 120.0]
