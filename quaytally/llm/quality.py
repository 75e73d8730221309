"""Quality rules for documents, and verdicts on the hosts they come from, in built-in functions.

A host whose documents mostly fail is dropped whole. Small hosts' failure rates are noisy, so each
rate is first shrunk towards a beta prior that is estimated from all hosts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from quaytally.llm.columns import (
    bind_once,
    pack_passthrough_columns,
    named,
    unpack_passthrough_columns,
    text_of,
    with_struct_fields,
    split_words,
)
from quaytally.llm.skew import salted_join
from quaytally.operators.frames import (
    BROADCAST_BYTES,
    broadcast_if_small,
    json_size_bytes,
)
from quaytally.session import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPETITION_WINDOW_SIZE = 3
_PRIOR_STRENGTH_BOUNDS = (2.0, 1_000.0)


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep, and the failure rate beyond which a host goes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    min_mean_word_chars: float = 3.0
    max_mean_word_chars: float = 12.0
    max_dup_line_share: float = 0.8
    max_capital_share: float = 0.4
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """By rule, whether a row of `measure` breaks it."""
        words = col("n_words")
        chars = col("word_chars")
        return {
            "too_short": words < self.min_words,
            "repetitive": 100 * col("n_repeat_words") > self.max_repeat_percent * words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * words,
            "word_length": ~chars.between(
                self.min_mean_word_chars * words, self.max_mean_word_chars * words
            ),
            "duplicate_lines": col("n_dup_lines")
            > self.max_dup_line_share * col("n_lines"),
            "capitals": col("n_capitals") > self.max_capital_share * chars,
        }


def add_quality_metrics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules need, each over the whole text.

    `n_words` (split at ASCII white space) and the `word_chars` in them; `n_symbols` of `#*$%&|<>`
    and `n_capitals`; `n_lines` with a word, and the `n_dup_lines` that equal an earlier one; and
    the `n_repeat_words` that lie in a window of three words which occurs more than once.

    A null or empty text has zeros. Each row is measured alone, in time n log n of its words, and
    the new columns replace any of their names.
    """

    def counts(text: Column, words: Column, lines: Column) -> Column:
        found = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in found.items())
        )

    def of_text(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        parts = struct(split_words(text).alias("words"), lines.alias("lines"))
        return bind_once(
            parts, lambda split: counts(text, split["words"], split["lines"])
        )

    return with_struct_fields(docs, bind_once(text_of(text_col), of_text))


def apply_rules(
    measured: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_col: str = "doc_id",
    host_col: str = "source",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add to rows of `measure` their `failed_rules`, `host_rate`, `host_rejected` and `kept`.

    A document is kept if it breaks no rule and its host isn't rejected; a value exactly at a limit
    passes. `measured` is stored once and read twice, so drop the text first if it isn't needed.
    Verdicts are broadcast if they take at most `broadcast_bytes`, and else joined with salt.

    A row without a host has no `host_rate` and is judged alone. Repeated rows count each time, no
    rows give no rows, and the new columns replace any of their names.
    """
    broken = [when(failed, lit(name)) for name, failed in rules.failures().items()]
    rows = measured.select(
        pack_passthrough_columns(measured.columns),
        named(host_col).cast("string").alias("host"),
        array_compact(array(*broken)).alias("failed_rules"),
    )
    rows = materialize(rows.withColumn("failed", size("failed_rules") > 0))
    hosts = evaluate_hosts(rows, rules.max_host_failure_rate).drop("n_docs", "n_failed")
    if json_size_bytes(hosts) <= broadcast_bytes:
        judged = rows.join(broadcast(hosts), "host", "left")
    else:
        judged = salted_join(rows, hosts, "host", col("carried")[id_col], "left")
    judged = judged.fillna(False, "host_rejected")
    judged = judged.withColumn("kept", ~col("failed") & ~col("host_rejected"))
    return unpack_passthrough_columns(
        judged, "failed_rules", "host_rate", "host_rejected", "kept"
    )


def drop_rejected(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The rows of `docs` that `apply_rules` keeps, unchanged; their texts are never stored.

    A rejected row is found again by its id and a hash of its host and text, so rows without an id,
    and different rows with one id, are each judged on their own.
    """
    identity = struct(
        docs[id_col].alias("id"), xxhash64(docs[host_col], docs[text_col])
    )
    rows = docs.select(
        identity.alias("identity"), named(host_col).alias("source"), named(text_col)
    )
    judged = apply_rules(
        add_quality_metrics(rows, text_col=text_col).drop(text_col),
        rules,
        id_col="identity",
    )
    rejected = broadcast_if_small(judged.filter("NOT kept").select("identity"))
    return docs.join(rejected, identity == rejected["identity"], "left_anti")


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """From rows of `host` and `failed`: `n_docs`, `n_failed`, `host_rate` and `host_rejected`.

    `host_rate` is the posterior mean of the host's failure rate. A host is rejected if that is over
    `max_failure_rate`, and over the corpus's rate by two posterior standard deviations: where all
    hosts fail alike, the host says nothing about a document that passes.
    """
    hosts = materialize(
        outcomes.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    mean, strength = _estimate_beta_prior(hosts)
    evidence = col("n_docs") + strength
    rate = (col("n_failed") + mean * strength) / evidence
    deviation = sqrt(rate * (1 - rate) / (evidence + 1))
    rejected = (rate > max_failure_rate) & (rate - 2 * deviation > mean)
    return hosts.withColumns({"host_rate": rate, "host_rejected": rejected})


def _estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The prior's mean, and how many documents it is worth, by the beta-binomial's moments.

    The more the hosts' rates scatter beyond what sampling explains, the weaker the prior.
    """
    count, docs, failed, squares, weighted = hosts.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_docs, 2))",
        "sum(pow(n_failed, 2) / n_docs)",
    ).first()
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    mean = failed / docs if count else 0.0
    if count in (0, 1, docs) or mean in (0, 1):
        return mean, strongest
    scatter = (weighted - failed * mean) / (mean * (1 - mean))
    correlation = (scatter - (count - 1)) / (docs - squares / docs - (count - 1))
    strength = 1 / correlation - 1 if correlation > 0 else strongest
    return mean, min(max(strength, weakest), strongest)


def _count_repeated_words(words: Column) -> Column:
    """Sorts the text's windows, so that equal ones are neighbours, and counts what those cover.

    All windows are sorted as plain numbers: a hash, with the position in the lower half. Only those
    with an equal hash, in most texts a handful, are sorted again by their words.
    """

    def window(at: Column) -> list[Column]:
        return [words[at + step] for step in range(_REPETITION_WINDOW_SIZE)]

    def hashed(at: Column) -> Column:
        return shiftleft(xxhash64(*window(at)), 32) + at

    def spelled_out(number: Column) -> Column:
        at = number.bitwiseAND(2**31 - 1).cast("int")
        return struct(concat_ws(" ", *window(at)).alias("text"), at.alias("at"))

    starts = sequence(lit(0), size(words) - _REPETITION_WINDOW_SIZE)
    likely = _find_duplicates(
        transform(starts, hashed), lambda number: shiftright(number, 32)
    )
    repeated = _find_duplicates(
        transform(likely, spelled_out), lambda spelled: spelled["text"]
    )
    spans = transform(
        repeated["at"], lambda at: sequence(at, at + (_REPETITION_WINDOW_SIZE - 1))
    )
    return when(
        size(words) > _REPETITION_WINDOW_SIZE, size(array_distinct(flatten(spans)))
    ).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose `key`, by which they must sort, another item has too."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def recurs(item: Column, at: Column) -> Column:
            return key(item).isin(key(get(ordered, at - 1)), key(get(ordered, at + 1)))

        return F.filter(ordered, recurs)

    return bind_once(sort_array(items), with_equal_neighbour)
