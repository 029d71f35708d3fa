"""Test the corpus jobs against reference SQL, on empty tables and as an end-to-end pipeline."""

import random

import pandas as pd
import pytest

import corpus_pipeline
from reelsift.llm import jobs, jobs_sql
from reelsift.llm.__main__ import JOBS, main
from reelsift.llm.tables import COLUMNS, read_corpus_table
from reelsift.llm.tokens import TokenStore
from reelsift.runtime import create_local_table, materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_near_duplicate,
    generate_text,
    run_sql,
    with_conflicting_columns,
    write_corpus,
)

REFERENCE_SQL_BY_JOB = {
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.web_archive: jobs_sql.ARCHIVED_PAGES,
    jobs.related_documents: jobs_sql.RELATED_DOCUMENTS,
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    corpus_dir = request.getfixturevalue(tables)
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], corpus_dir)
    assert len(expected) > 0
    assert_same_rows(job(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        *REFERENCE_SQL_BY_JOB,
        jobs.token_ids,
        jobs.personal_data,
        jobs.source_mix,
        jobs.formatted_chats,
        jobs.token_counts,
        jobs.languages,
        corpus_pipeline.run,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_cli_writes_report_and_output_files(spark, odd_corpus, tmp_path):
    main(["formatted_chats", odd_corpus, str(tmp_path)])
    report, parts = (pd.read_parquet(tmp_path / name) for name in ("result", "files"))
    assert len(JOBS) == 10 and report.n_turns.sum() == parts.n_turns.sum() > 0


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, odd_corpus):
    rows = [
        (None, "a text without an id", "en", None, None),
        (10**6, generate_text(random.Random(0), 300_000), None, "web", None),
    ]
    corpus_docs = read_corpus_table(spark, odd_corpus, "documents")
    docs = corpus_docs.union(create_local_table(spark, rows, corpus_docs.schema))
    docs = materialize(
        with_conflicting_columns(docs.union(docs.where("doc_id % 3 = 0")))
    )
    input_rows = set(docs.collect())
    *filter_stages, (_, store_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result = stage(spark, docs, odd_corpus)
        assert result.dtypes == docs.dtypes
        assert set() < set(result.collect()) < input_rows
    assert store_stage(spark, docs, odd_corpus).count() == docs.count()


def test_each_pipeline_stage_consumes_previous_output(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 40)
    langs = ["en", "de"] * 20
    clean_texts = [generate_text(rng, 200, lang) for lang in langs]
    dirty_texts = {
        40: None,
        41: "123 456 ...",
        42: clean_texts[0].upper(),
        43: make_near_duplicate(rng, clean_texts[1], 2),
        44: f"{generate_text(rng, 100)} {benchmark_text}",
        45: f"{generate_text(rng, 900)} {benchmark_text}",
    }
    rows = [
        (n, text, lang, "abc"[n % 3])
        for n, (text, lang) in enumerate(zip(clean_texts, langs))
    ]
    rows += [(doc_id, text, None, "c") for doc_id, text in dirty_texts.items()] + rows[
        5:6
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(0, benchmark_text)])

    result = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out")).toPandas()
    outputs = [
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(table.columns) == COLUMNS["documents"] for table in outputs)
    identified, deduplicated, decontaminated, mixed = (
        sorted(table.doc_id) for table in outputs
    )
    assert identified == sorted([*range(40), 5, 42, 43, 44, 45])
    assert deduplicated == [*range(40), 44, 45]
    assert decontaminated == [*range(40), 45]

    word_counts = (
        outputs[-1].text.str.split().str.len().groupby(outputs[-1].source).sum()
    )
    assert (word_counts / word_counts.sum()).tolist() == pytest.approx(
        [1 / 6, 2 / 6, 3 / 6], abs=0.04
    )
    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)
    assert (
        result.sort_values("start").doc_id.tolist()
        == outputs[-1].doc_id.tolist()
        != mixed
    )
    assert TokenStore(spark, result.store[0]).index().count() == len(mixed)
