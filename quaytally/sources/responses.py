"""Parsing of stored API responses whose body is expected to be a JSON array of records."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit

from quaytally.functions.text import quoted
from quaytally.operators.frames import with_pushdown_barrier

# Ordering columns for deduplication: the latest record for a key supersedes earlier ones.
FETCH_ORDER = ("fetched_at", "response_id", "record_no")

# Number of characters of an invalid payload to keep for debugging.
EXCERPT_LENGTH = 200

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PROBLEM_EXPR = r"""CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'request failed'
    WHEN map_keys(body) IS DISTINCT FROM array('records', '{end}') THEN
        IF(payload RLIKE r'^\s*[{{]', 'not an array of objects', 'not valid JSON')
    WHEN body.records IS NULL OR exists(body.records, record -> record IS NULL)
        THEN 'not an array of objects'
    WHEN size(body.records) = 0 THEN 'no records'
END"""


def unpack_responses(responses_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each response into one row per record, with `record_no` and string-typed `fields`.

    A response that failed, or whose `payload` is not a valid, non-empty array of objects, produces
    a single row with a `problem` and an `excerpt` of the payload. Each payload is parsed once.
    """
    record_ddl = ", ".join(f"{quoted(field)}: string" for field in fields)
    # `from_json` accepts a single object as an array and ignores content after the first value.
    # To detect both cases, wrap the payload in an envelope that must parse to exactly two keys.
    # The second key is a random sentinel, so the payload can't spoof it.
    sentinel_key = uuid.uuid4().hex
    envelope = concat(lit('{"records":'), "payload", lit(f',"{sentinel_key}":null}}'))
    body = from_json(
        envelope, f"map<string, array<struct<{record_ddl}>>>", _STRICT_JSON_OPTIONS
    )
    passthrough_columns = [
        column for column in responses_df.columns if column != "payload"
    ]
    problem = expr(_PROBLEM_EXPR.format(end=sentinel_key))
    validated_df = responses_df.withColumn("body", body).withColumn("problem", problem)
    excerpt = expr(f"IF(problem IS NULL, NULL, left(payload, {EXCERPT_LENGTH}))")
    return (
        with_pushdown_barrier(validated_df, "problem")
        .withColumn("excerpt", excerpt)
        .selectExpr(
            *passthrough_columns,
            "problem",
            "excerpt",
            "posexplode_outer(IF(problem IS NULL, body.records, NULL)) AS (record_no, record)",
        )
        .select(*passthrough_columns, "problem", "excerpt", "record_no", "record.*")
    )
