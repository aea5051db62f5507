"""Tests that each pipeline stage removes only its target cases and preserves clean documents."""

import random

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from channelmill.sources.scratch import materialize
from tests.llm.corpora import create_corpus_df, edge_case_documents, random_text
from tests.support import collect_sorted_rows


def documents(spark, rows):
    lang = when(col("doc_id") % 7 != 0, "aa")
    n_chars = length("text").cast("long")
    metadata_columns = {
        "lang": lang,
        "source": lit(None).cast("string"),
        "n_chars": n_chars,
    }
    return create_corpus_df(spark, rows).withColumns(metadata_columns)


def compute_stage_results(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, "unused"), name)
    return results


def test_each_stage_removes_only_its_target_cases(spark):
    rng = random.Random(1)
    clean_rows = [
        (n, random_text(rng, 200).replace(" ka ", "\nka ")) for n in range(30)
    ]
    long_text = random_text(rng, 6_000)
    unique_text = random_text(rng, 200)
    passage = " ".join(clean_rows[3][1].split()[:60])
    dirty_rows = [
        *((40, "12345 !!!"), (41, clean_rows[1][1].replace(" ", "", 1))),
        *((42, long_text), (43, f"{long_text} more")),
        *((44, f"{unique_text}\n{passage}"), (45, passage)),
    ]
    docs = documents(spark, clean_rows + dirty_rows)
    results = compute_stage_results(spark, docs)
    remaining_ids = [
        {doc_id for (doc_id,) in collect_sorted_rows(stage_df.select("doc_id"))}
        for stage_df in results.values()
    ]
    dropped_ids = [
        before - after
        for before, after in zip(
            [set(dict(clean_rows + dirty_rows)), *remaining_ids], remaining_ids
        )
    ]
    assert dropped_ids == [{40}, {41}, {43}, {45}, set()]

    cleaned_df = results["substring_dedup"]
    assert cleaned_df.dtypes == docs.dtypes
    changed_df = cleaned_df.exceptAll(docs).select("doc_id", "text", "n_chars")
    assert collect_sorted_rows(changed_df) == [(44, unique_text, len(unique_text))]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_each_filter_handles_edge_case_documents_in_isolation(spark, name, stage):
    docs = documents(spark, edge_case_documents())
    filtered_df = stage(spark, docs, "unused")
    ids = [row.doc_id for row in filtered_df.collect()]
    assert (
        filtered_df.dtypes == docs.dtypes
        and ids.count(906) == 2
        and {903, 908, 909} <= set(ids)
    )
    assert ids.count(905) <= (2 if name == "language_id" else 1)


def test_empty_input_returns_no_rows(spark):
    assert all(
        result.isEmpty()
        for result in compute_stage_results(spark, documents(spark, [])).values()
    )


def test_end_to_end_run_packs_most_sample_documents(spark, data_root):
    pieces_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert 160 < pieces_df.select("doc_id").distinct().count() < 190
