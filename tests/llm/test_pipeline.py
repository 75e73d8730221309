"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from quaytally.llm.queries import read_corpus
from quaytally.session import materialize_as_table
from quaytally.sinks.outputs import read_published
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def collect_doc_ids(df):
    return [doc_id for (doc_id,) in collect_rows(df, "doc_id")]


def test_each_filter_stage_drops_expected_documents(spark):
    clean = [(n, generate_text(n, 200), "en", f"host{n % 2}") for n in range(6)]
    edge_cases = [
        (6, generate_text(6, 200)),
        (7, generate_text(7, 30_000), "en"),
        (None, generate_text(8, 200)),
        clean[5],
    ]
    unknown_language = [
        (10, None, "en"),
        (11, "", "en"),
        (12, "1 2 3 " * 50),
        (13, "привет мир " * 50),
    ]
    low_quality = [
        (20, generate_text(20, 10), "en", "host0"),
        (21, generate_text(21, 200).replace(" ", " | "), "en"),
    ]
    duplicates = [
        (30, clean[0][1], "en"),
        (31, replace_random_words(clean[1][1], 1, 3), "en"),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, clean + edge_cases + unknown_language + low_quality + duplicates
        )
    )
    retained_ids = [None, 0, 1, 2, 3, 4, 5, 5, 6, 7]

    *filters, packing = (stage for _, stage in corpus_pipeline.STAGES)
    columns = docs.columns
    for stage, ids_dropped_later in zip(
        filters, ([20, 21, 30, 31], [30, 31], []), strict=True
    ):
        docs = materialize_as_table(stage(spark, docs, ""))
        assert (
            docs.columns == columns
            and collect_doc_ids(docs) == retained_ids + ids_dropped_later
        )
    assert collect_doc_ids(packing(spark, docs, "").filter("piece = 0")) == retained_ids


def test_language_filter_keeps_bilingual_text_and_drops_unknown_language(spark):
    north, south = "aba cab " * 50, "xyx zxy " * 50
    rows = [
        (1, north, "north"),
        (2, south, "south"),
        (3, north + south),
        (4, "mnm omn " * 50),
    ]
    docs = make_documents(spark, rows)
    assert collect_doc_ids(corpus_pipeline.keep_known_languages(spark, docs, "")) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("stray", ["EN", "en-US", "xx"])
def test_language_filter_tolerates_a_few_mislabeled_rows(spark, stray):
    docs = make_documents(
        spark,
        [(n, generate_text(n, 200), "en" if n < 40 else stray) for n in range(45)],
    )
    assert collect_doc_ids(
        corpus_pipeline.keep_known_languages(spark, docs, "")
    ) == list(range(45))


def test_language_filter_keeps_text_quoting_another_language(spark):
    south = ("ci", "ón", "ma", "do", "la", "as", "qu", "os", "pa", "ba")
    rows = [(n, generate_text(n, 200), "en") for n in range(10)]
    rows += [(n, generate_text(n, 200, south), "south") for n in range(10, 20)]
    rows += [
        (n, f'{generate_text(n, 120)} "{generate_text(n, n, south)}"', "en")
        for n in (30, 60, 100)
    ]
    rows += [
        (n, f'{generate_text(n, 120)} "{generate_text(n, n, south)}"')
        for n in (110, 120, 130)
    ]
    docs = make_documents(spark, rows)
    assert collect_doc_ids(
        corpus_pipeline.keep_known_languages(spark, docs, "")
    ) == collect_doc_ids(docs)


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabeled(spark):
    docs = make_documents(spark, ["word", "42", None])
    assert collect_doc_ids(corpus_pipeline.keep_known_languages(spark, docs, "")) == [0]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, name, stage):
    assert stage(spark, make_documents(spark, []), "").isEmpty()


def test_packed_sample_corpus_excludes_low_quality_and_duplicate_documents(
    spark, tiny_dir
):
    packed_ids = set(collect_doc_ids(corpus_pipeline.run(spark, tiny_dir)))
    texts = dict(collect_rows(read_corpus(spark, tiny_dir), "doc_id", "text"))
    low_quality_ids = set(
        collect_doc_ids(read_corpus(spark, tiny_dir, "labels").filter("quality = 0"))
    )
    assert low_quality_ids and not packed_ids & low_quality_ids
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, tiny_dir, out, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    language, quality, _, packing = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [language, (quality[0], interrupt), packing]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish_corpus(spark, tiny_dir, out)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(language[0], interrupt), quality, packing]
    )
    sequences_df = corpus_pipeline.publish_corpus(spark, tiny_dir, out)
    packed_ids_df = sequences_df.selectExpr("explode(doc_ids) AS doc_id").distinct()
    assert (
        collect_doc_ids(packed_ids_df)
        == collect_doc_ids(read_published(spark, f"{out}/quality_rules"))
        != []
    )
