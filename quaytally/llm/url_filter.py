"""Filtering web captures by a block list as it stood when each was fetched, in built-in functions.

A list entry's `pattern` is a host, which covers its subdomains, perhaps with a path, which covers
what lies below it. Scheme, user, port, query, fragment and the host's case don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    array_size,
    arrays_overlap,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    explode_outer,
    expr,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_url_decode,
    when,
)

from quaytally.llm.columns import (
    bind_once,
    pack_passthrough_columns,
    named,
    unpack_passthrough_columns,
)
from quaytally.operators.frames import (
    BROADCAST_BYTES,
    broadcast_if_small,
    json_size_bytes,
)
from quaytally.session import materialize

# Of entries for one pattern on one day, the action that stands last here wins.
ACTIONS = ("remove", "allow", "block")
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (`pattern`, `listed_on`, `action`, `category`) into intervals.

    An entry holds from its day until the day of the pattern's next entry; `remove` only ends one.
    Gives `rule` (the pattern in normal form), `action`, `category`, `valid_from` and `valid_to`
    (excluded; null while open). Entries that repeat the state before them are merged, so daily
    copies of a list make one interval, and a rule never has more rows than the calendar has days.
    Entries without a host, a day or a known action are left out.
    """
    precedence = array_position(lit(list(ACTIONS)), lower(trim("action")))
    rule = bind_once(
        _parse_url(col("pattern")),
        lambda at: _format_rule(at["labels"], at["segments"]),
    )
    daily = (
        entries.select(
            rule.alias("rule"),
            col("listed_on").try_cast("date").alias("valid_from"),
            struct(precedence.cast("int").alias("precedence"), "category").alias(
                "state"
            ),
        )
        .filter(
            "rule NOT LIKE '/%' AND valid_from IS NOT NULL AND state.precedence > 0"
        )
        .groupBy("rule", "valid_from")
        .agg(F.max("state").alias("state"))
    )
    history = Window.partitionBy("rule").orderBy("valid_from")
    return (
        daily.withColumn("repeats", col("state").eqNullSafe(lag("state").over(history)))
        .filter("NOT repeats")
        .select(
            "rule",
            element_at(lit(list(ACTIONS)), col("state.precedence")).alias("action"),
            "state.category",
            "valid_from",
            lead("valid_from").over(history).alias("valid_to"),
        )
        .filter("action <> 'remove'")
    )


def filter_captures(
    captures: DataFrame,
    intervals: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    time_col: str = "fetched_at",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Judge every capture by the rows of `validity_intervals` that held on the day of its fetch.

    Gives its id, address and time, `blocked`, and the deciding `rule`, `action`, `category`,
    `valid_from` and `valid_to`. Of several rules the one with the longest host decides, and then
    the one with the longest path, so an `allow` can make an exception from a wider `block`.

    Each capture is expanded into the rules that could cover it, which makes this an equi-join. The
    list is broadcast if it takes at most `broadcast_bytes`; else adaptive execution splits hot
    rules. A capture without a host or time matches nothing and isn't blocked. Rows that are equal
    in id, address and time are one capture, and other columns are ignored.
    """
    listed = materialize(intervals.withColumn("depth", _rule_depth(col("rule"))))
    labels, segments = listed.agg(
        F.max("depth.labels"), F.max("depth.segments")
    ).first()
    if json_size_bytes(listed) <= broadcast_bytes:
        listed = broadcast(listed)
    rules = bind_once(
        _parse_url(named(url_col)),
        lambda at: _candidate_rules(at, labels or 1, segments or 0),
    )
    candidates = captures.select(
        struct(*map(named, (id_col, url_col, time_col))).alias("capture"),
        named(time_col).try_cast("date").alias("day"),
        explode_outer(rules).alias("candidate"),
    )
    holds = expr(
        "candidate = rule AND day >= valid_from AND (day < valid_to) IS NOT FALSE"
    )
    verdict = ("rule", "action", "category", "valid_from", "valid_to")
    return (
        candidates.join(listed, holds, "left")
        .groupBy("capture")
        .agg(F.max(struct("depth", *verdict)).alias("closest"))
        .select(
            "capture.*",
            col("closest.action").eqNullSafe("block").alias("blocked"),
            *(f"closest.{name}" for name in verdict),
        )
    )


def drop_blocked(
    captures: DataFrame,
    intervals: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """The rows of `captures` that `filter_captures` doesn't block, with all their columns.

    Repeated rows share their fate, and those without an address or a time stay. Only ids, addresses
    and times meet the list, never the pages' contents.
    """
    capture = struct(*map(named, (id_col, url_col, time_col))).alias("capture")
    judged = filter_captures(
        captures, intervals, id_col=id_col, url_col=url_col, time_col=time_col
    )
    blocked = broadcast_if_small(judged.filter("blocked").select(capture))
    rows = captures.select(capture, pack_passthrough_columns(captures.columns))
    return unpack_passthrough_columns(rows.join(blocked, "capture", "left_anti"))


def extract_host(url: Column) -> Column:
    """The host of an address in lower case, without a closing dot; empty if it has none."""
    return lower(btrim(regexp_extract(url, _URL_PATTERN, 1), lit(".")))


def _parse_url(url: Column) -> Column:
    """The host's `labels`, and the path's decoded `segments` with `.` and `..` resolved."""

    def split_host(host: Column) -> Column:
        is_number = host.rlike(r"^(\[.*|[0-9.]+)$")
        return when(is_number, array(host)).otherwise(split(host, r"\."))

    def step(path: Column, segment: Column) -> Column:
        return (
            when(segment == "..", F.slice(path, 1, greatest(size(path) - 1, lit(0))))
            .when(segment == ".", path)
            .otherwise(array_append(path, segment))
        )

    def resolve(parts: Column) -> Column:
        resolved = aggregate(parts, array().cast("array<string>"), step)
        return when(arrays_overlap(parts, lit([".", ".."])), resolved).otherwise(parts)

    def decode(segment: Column) -> Column:
        return coalesce(try_url_decode(replace(segment, lit("+"), lit("%2B"))), segment)

    written = array_remove(split(trim(regexp_extract(url, _URL_PATTERN, 2)), "/"), "")
    segments = bind_once(transform(written, decode), resolve)
    return struct(
        bind_once(extract_host(url), split_host).alias("labels"),
        segments.alias("segments"),
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat(array_join(labels, "."), lit("/"), array_join(segments, "/"))


def _rule_depth(rule: Column) -> Column:
    labels = regexp_count(substring_index(rule, "/", 1), lit(r"\.")) + 1
    return struct(
        labels.alias("labels"), regexp_count(rule, lit("/(?!$)")).alias("segments")
    )


def _candidate_rules(address: Column, most_labels: int, most_segments: int) -> Column:
    """Every host suffix with every path prefix, as deep as any rule of the list goes."""
    labels = address["labels"]
    segments = address["segments"]
    suffixes = sequence(lit(1), least(array_size(labels), lit(most_labels)))
    prefixes = sequence(lit(0), least(array_size(segments), lit(most_segments)))

    def with_paths(kept: Column) -> Column:
        host = F.slice(labels, -kept, kept)
        return transform(
            prefixes, lambda depth: _format_rule(host, F.slice(segments, 1, depth))
        )

    return flatten(transform(suffixes, with_paths))
