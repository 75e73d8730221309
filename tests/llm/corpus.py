"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

from quaytally.operators.frames import literal_frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "12 345 ... !!",
    "  Two  spaces,\r\nÉCOLE's İ ß no break\x1c ́é ",
    "😀 𠀀 日本語のテキスト ▁ \0 �",
    "<s> <unk> <0x41> <|endoftext|>",
    " " * 37 + "indented",
]

# Column names that the operators use for outputs and intermediate values.
CONFLICTING_COLUMNS = """
    carried salt count place length size group id host failed kept score labels ids shard slot
    offset sequence_id n_words fingerprint rule day component_id lang_pred spans surplus
""".split()


def generate_text(
    seed,
    num_words,
    syllables=("th", "er", "on", "an", "re", "he", "in", "ed", "st", "ly"),
):
    """Generate random words of two to four syllables, so two texts share almost no shingles."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text, seed, num_edits):
    """Replace randomly chosen words with tokens unique to the seed."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text, lang, source) tuples or plain texts.

    `lang` and `source` are optional. A plain text uses its index as `doc_id`.
    """
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return literal_frame(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df):
    """Add a string column for every name that could collide with an operator's own columns."""
    names = [
        name for name in (*CONFLICTING_COLUMNS, "odd.`name`") if name not in df.columns
    ]
    return df.select("*", *(lit("extra").alias(name) for name in names))


def collect_by_id(df):
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def uses_python_udf(df):
    """Return whether the DataFrame's physical plan contains a Python UDF."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
