"""API jobs: request selection, fetching, envelopes, flattened payloads and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import accept_repeated_keys
from millrace.operators import api
from millrace.session import stored, table_path
from millrace.sources import http
from millrace.sources.sinks import write_envelopes
from millrace.sources.tables import read_raw

# Requests per minute a source may receive.
DEFAULT_RATE_PER_MINUTE = 60


def select_requests(spark, root, api_name: str | None = None, endpoint: str | None = None):
    return api.select_requests(read_raw(spark, root, "api_registry"), api_name, endpoint)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    registry = read_raw(spark, root, "api_registry")
    return http.requests_with_auth(registry, api.select_requests(registry))


def fetch_api_endpoints(spark, root):
    """Call every selected endpoint once; one response row per request, failures included."""
    return stored(http.fetch_endpoints(_requests(spark, root)), "responses")


def rate_limited_fetch(spark, root, rate_per_minute: int = DEFAULT_RATE_PER_MINUTE):
    """As ``fetch_api_endpoints``, keeping each source within ``rate_per_minute`` calls."""
    return stored(http.fetch_endpoints(_requests(spark, root), rate_per_minute=rate_per_minute), "responses")


def extract_api_sources(spark, root, target: str | None = None, transport: http.Transport = http.urllib_transport):
    """Call every enabled endpoint and replace the stored envelope of each that answers well.

    A bad answer fails its endpoint alone, which keeps its last good envelope. Every run
    calls again. Returns one outcome per endpoint.
    """
    fetched = stored(http.fetch_endpoints(_requests(spark, root), transport=transport), "responses")
    write_envelopes(api.envelopes_from_fetch(fetched), target or table_path(spark, "api_envelopes"))
    return api.fetch_outcomes(fetched)


def responses(spark, root):
    accept_repeated_keys(spark)
    return read_raw(spark, root, "api_responses")


def wrap_api_envelopes(spark, root):
    return api.wrap_envelopes(responses(spark, root))


def write_latest_envelopes(spark, root, target: str | None = None):
    """Write the newest good envelope of each endpoint, one JSON output per endpoint.

    The picked envelopes are stored once: the output and the returned summary hold the
    same rows.
    """
    latest = stored(api.latest_envelopes(responses(spark, root)), "envelopes")
    write_envelopes(latest, target or table_path(spark, "api_envelopes"))
    return latest.select("source", "endpoint", "response_id", "extracted_at", "record_count")


def api_extraction_summary(spark, root):
    return api.extraction_summary(responses(spark, root))


def load_run_summary(spark, root):
    return api.load_run_summary(read_raw(spark, root, "load_audit"))


def stage_posts(spark, root):
    return api.stage_posts(responses(spark, root))


def stage_users(spark, root):
    return api.stage_users(responses(spark, root))


# -- reference SQL (DuckDB) ----------------------------------------------------
# Independent statements of what the jobs return, over the raw tables registered as
# views under their own names.

RECORD_COUNT_SQL = ("CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' "
                    "THEN json_array_length(body) ELSE 1 END END")

OK_RESPONSES_CTE = """
ok AS (
    SELECT DISTINCT ON (response_id) * FROM api_responses
    WHERE status_code = 200 AND json_valid(body) ORDER BY response_id)"""

SELECT_REQUESTS_SQL = """
SELECT source, endpoint, method, base_url || path AS url, auth_type, params FROM api_registry WHERE enabled"""

WRAP_API_ENVELOPES_SQL = f"""WITH {OK_RESPONSES_CTE}
SELECT response_id, fetched_at AS extracted_at, source, endpoint, url, {RECORD_COUNT_SQL}::BIGINT AS record_count,
       body AS data
FROM ok"""

WRITE_LATEST_ENVELOPES_SQL = f"""
SELECT source, endpoint, response_id, fetched_at AS extracted_at, {RECORD_COUNT_SQL}::BIGINT AS record_count
FROM (SELECT *, row_number() OVER (PARTITION BY source, endpoint ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM api_responses WHERE status_code = 200 AND json_valid(body))
WHERE rn = 1"""

API_EXTRACTION_SUMMARY_SQL = f"""
WITH r AS (
    SELECT DISTINCT ON (response_id) response_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date,
           coalesce(status_code = 200 AND json_valid(body), false) AS ok, {RECORD_COUNT_SQL} AS n
    FROM api_responses ORDER BY response_id)
SELECT run_date, count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE NOT ok) AS failed,
       coalesce(sum(n) FILTER (WHERE ok), 0)::BIGINT AS records
FROM r GROUP BY run_date ORDER BY run_date"""

LOAD_RUN_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM load_audit)
SELECT run_ts, count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE ok IS NOT TRUE) AS failed,
       coalesce(sum(row_count) FILTER (WHERE ok), 0)::BIGINT AS rows_loaded,
       coalesce(list_sort(list_distinct(list(file) FILTER (WHERE ok IS NOT TRUE))), []) AS failed_files
FROM e GROUP BY run_ts ORDER BY run_ts"""

POST_JSON = '{"userId": "BIGINT", "id": "BIGINT", "title": "VARCHAR", "body": "VARCHAR"}'

STAGE_POSTS_SQL = f"""
WITH ok AS (
    SELECT DISTINCT ON (response_id) * FROM api_responses
    WHERE endpoint = 'posts' AND status_code = 200 AND json_valid(body) ORDER BY response_id),
e AS (
    SELECT response_id, fetched_at,
           unnest(CASE WHEN json_type(body) = 'ARRAY' THEN from_json(body, '[{POST_JSON}]')
                       ELSE [from_json(body, '{POST_JSON}')] END) AS p
    FROM ok)
SELECT response_id, fetched_at, p.id AS post_id, p.userId AS user_id, p.title AS title, p.body AS body FROM e"""

USER_JSON = ('{"id": "BIGINT", "name": "VARCHAR", "username": "VARCHAR", "email": "VARCHAR", '
             '"address": {"street": "VARCHAR", "suite": "VARCHAR", "city": "VARCHAR", "zipcode": "VARCHAR", '
             '"geo": {"lat": "VARCHAR", "lng": "VARCHAR"}}, "phone": "VARCHAR", "website": "VARCHAR", '
             '"company": {"name": "VARCHAR", "catchPhrase": "VARCHAR", "bs": "VARCHAR"}}')

STAGE_USERS_SQL = f"""
WITH ok AS (
    SELECT DISTINCT ON (response_id) * FROM api_responses
    WHERE endpoint = 'users' AND status_code = 200 AND json_valid(body) ORDER BY response_id),
e AS (
    SELECT response_id,
           unnest(CASE WHEN json_type(body) = 'ARRAY' THEN from_json(body, '[{USER_JSON}]')
                       ELSE [from_json(body, '{USER_JSON}')] END) AS u
    FROM ok)
SELECT response_id, u.id AS user_id, u.name AS name, u.username AS username, u.email AS email,
       u.address.street AS street, u.address.suite AS suite, u.address.city AS city,
       u.address.zipcode AS zipcode, TRY_CAST(u.address.geo.lat AS DOUBLE) AS lat,
       TRY_CAST(u.address.geo.lng AS DOUBLE) AS lng, u.phone AS phone, u.website AS website,
       u.company.name AS company_name
FROM e"""
