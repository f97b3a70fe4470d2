"""API extraction: request selection, captured responses, envelopes and flattened payloads.

A captured response succeeds when its status is 200 and its body parses as JSON.
Retries repeat a whole response row under the same ``response_id``; such copies count
once. JSON is parsed JVM-side (``try_parse_json``, ``from_json``) - no Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions import is_json, record_count, utc_date


def select_requests(registry: DataFrame, api: str | None = None, endpoint: str | None = None) -> DataFrame:
    """Registry rows a run will call.

    Without ``api`` only enabled sources are kept; naming an ``api`` keeps exactly that
    source even if disabled. ``endpoint`` filters across the kept sources.
    """
    rows = registry.where(F.col("enabled")) if api is None else registry.where(F.col("source") == api)
    if endpoint is not None:
        rows = rows.where(F.col("endpoint") == endpoint)
    return rows.select("source", "endpoint", "method",
                       F.concat("base_url", "path").alias("url"),
                       "auth_type", "params")


def succeeded(responses: DataFrame) -> F.Column:
    return (F.col("status_code") == 200) & is_json(F.col("body"))


def successful_responses(responses: DataFrame) -> DataFrame:
    """Successful responses, one row per response_id.

    Filtering before the de-duplication keeps failed bodies out of the shuffle.
    """
    return responses.where(succeeded(responses)).dropDuplicates(["response_id"])


def wrap_envelopes(responses: DataFrame) -> DataFrame:
    """Extraction envelope per successful response: metadata, record count, body as data."""
    return successful_responses(responses).select(
        "response_id",
        F.col("fetched_at").alias("extracted_at"),
        "source", "endpoint", "url",
        record_count(F.col("body")).alias("record_count"),
        F.col("body").alias("data"))


def envelopes_from_fetch(fetched: DataFrame) -> DataFrame:
    """Extraction envelopes of the successful rows of a live fetch
    (``millrace.sources.http.fetch_endpoints``): metadata, record count, body as data."""
    return fetched.where(F.col("ok")).select(
        F.col("fetched_at").alias("extracted_at"), "source", "endpoint", "url",
        record_count(F.col("body")).alias("record_count"), F.col("body").alias("data"))


def fetch_outcomes(fetched: DataFrame) -> DataFrame:
    """One row per called endpoint: whether it answered well, and its records or error."""
    return fetched.select("source", "endpoint", "url", "ok",
                          F.when(F.col("ok"), record_count(F.col("body"))).alias("record_count"), "error")


def latest_envelopes(responses: DataFrame) -> DataFrame:
    """Per (source, endpoint), the newest successful response (ties: larger response_id).

    A combining ``max(struct)``: each partition ships one candidate per endpoint.
    """
    ok = responses.where(succeeded(responses))
    newest = ok.groupBy("source", "endpoint").agg(
        F.max(F.struct("fetched_at", "response_id", "url", "body")).alias("_r"))
    return newest.select(
        "source", "endpoint",
        F.col("_r.response_id").alias("response_id"),
        F.col("_r.fetched_at").alias("extracted_at"),
        record_count(F.col("_r.body")).alias("record_count"),
        F.col("_r.url").alias("url"),
        F.col("_r.body").alias("data"))


def extraction_summary(responses: DataFrame) -> DataFrame:
    """Succeeded and failed requests per UTC run date, and records of the successes.

    JSON is checked before the shuffle, so only narrow columns are de-duplicated.
    """
    ok = succeeded(responses)
    per_response = (responses.select(
        "response_id", utc_date(F.col("fetched_at")).alias("run_date"),
        ok.alias("ok"), F.when(ok, record_count(F.col("body"))).alias("records"))
        .dropDuplicates(["response_id"]))
    return (per_response.groupBy("run_date").agg(
                F.count_if(F.col("ok")).alias("succeeded"),
                F.count_if(~F.col("ok")).alias("failed"),
                F.coalesce(F.sum("records"), F.lit(0).cast("bigint")).alias("records"))
            .orderBy("run_date"))


def load_run_summary(audit: DataFrame) -> DataFrame:
    """Per load run: distinct audit lines succeeded and failed, rows loaded, failed files."""
    events = audit.distinct()
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return (events.groupBy("run_ts").agg(
                F.count_if(ok).alias("succeeded"),
                F.count_if(~ok).alias("failed"),
                F.coalesce(F.sum(F.when(ok, F.col("row_count"))), F.lit(0).cast("bigint")).alias("rows_loaded"),
                F.sort_array(F.collect_set(F.when(~ok, F.col("file")))).alias("failed_files"))
            .orderBy("run_ts"))


POST = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
])

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StructType([
        T.StructField("street", T.StringType()),
        T.StructField("suite", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("geo", T.StructType([
            T.StructField("lat", T.StringType()),
            T.StructField("lng", T.StringType()),
        ])),
    ])),
    T.StructField("phone", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("company", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("catchPhrase", T.StringType()),
        T.StructField("bs", T.StringType()),
    ])),
])


def payload_elements(body, element: T.StructType):
    """A JSON body as an array of ``element`` structs: an array gives its elements, a
    single object gives one element."""
    is_array = F.json_array_length(body).isNotNull()
    return F.when(is_array, F.from_json(body, T.ArrayType(element))).otherwise(
        F.array(F.from_json(body, element)))


def stage_posts(responses: DataFrame) -> DataFrame:
    """One row per post of the successful 'posts' responses."""
    ok = successful_responses(responses.where(F.col("endpoint") == "posts"))
    return (ok.select("response_id", "fetched_at", F.explode(payload_elements(F.col("body"), POST)).alias("p"))
            .select("response_id", "fetched_at",
                    F.col("p.id").alias("post_id"), F.col("p.userId").alias("user_id"),
                    F.col("p.title").alias("title"), F.col("p.body").alias("body")))


def stage_users(responses: DataFrame) -> DataFrame:
    """One row per user of the successful 'users' responses, address and company flattened."""
    ok = successful_responses(responses.where(F.col("endpoint") == "users"))
    u = F.col("u")
    return (ok.select("response_id", F.explode(payload_elements(F.col("body"), USER)).alias("u"))
            .select("response_id",
                    u["id"].alias("user_id"), u["name"].alias("name"), u["username"].alias("username"),
                    u["email"].alias("email"),
                    u["address"]["street"].alias("street"), u["address"]["suite"].alias("suite"),
                    u["address"]["city"].alias("city"), u["address"]["zipcode"].alias("zipcode"),
                    u["address"]["geo"]["lat"].try_cast("double").alias("lat"),
                    u["address"]["geo"]["lng"].try_cast("double").alias("lng"),
                    u["phone"].alias("phone"), u["website"].alias("website"),
                    u["company"]["name"].alias("company_name")))
