"""Tests for the byte CNN's gradients and for language identification on unseen text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from channelmill.llm import queries
from channelmill.llm.byte_cnn import ByteCNN
from channelmill.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

# Syllables for three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi su te",
    "bb": "sch ein ung ber ach",
    "cc": "да но ст ов ре",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    languages = [*["aa"] * 200, *["bb"] * 30, *["cc"] * 5]
    texts = [random_text(rng, 60, SYLLABLES_BY_LANGUAGE[lang]) for lang in languages]
    docs = create_df(
        spark, lang=[*languages, None, "dd", "dd"], text=[*texts, "x", None, "1"]
    )
    return with_conflicting_columns(docs)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_examples=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteCNN.random(3, 4, rng)
    windows = rng.integers(0, 256, (6, 12), np.uint8)
    targets = np.eye(3, dtype=np.float32)[[0, 1, 2, 0, 1, 2]]
    for param, gradient in zip(
        network.parameters(), network.gradients(windows, targets)
    ):
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), param.shape)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            param[max_grad_index] += delta
            losses.append(-(targets * np.log(network.probabilities(windows))).sum() / 6)
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[max_grad_index], rel=0.03
        )


def test_identifies_held_out_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir)
    predictions = result_df.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    ).toPandas()
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == 1_000
        and 200 < len(held_out) < 300
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_scores_full_text_and_learns_rare_languages(spark, model):
    rng = random.Random(2)
    mixed_text = f"{random_text(rng, 2_000, SYLLABLES_BY_LANGUAGE['aa'])} {random_text(rng, 9_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    docs = create_corpus_df(
        spark,
        [
            (1, mixed_text),
            (2, random_text(rng, 4, SYLLABLES_BY_LANGUAGE["cc"]) + " 0" * 900),
        ],
    )
    assert model.languages == ["aa", "bb", "cc"]
    (_, mixed_lang, mixed_score, _), (_, rare_lang, rare_score, _) = (
        collect_sorted_rows(identify_languages(docs, model))
    )
    assert (mixed_lang, rare_lang) == (
        "bb",
        "cc",
    ) and 0.7 < mixed_score < 0.9 < rare_score
    assert collect_sorted_rows(
        filter_identified_documents(docs, model, min_score=0.9).select("doc_id")
    ) == [(2,)]


def test_identification_is_case_insensitive(spark, model):
    texts = [
        random_text(random.Random(3), 40, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    lower, upper = (
        list(enumerate(map(convert_case, texts)))
        for convert_case in (str.lower, str.upper)
    )
    rows = collect_sorted_rows(
        identify_languages(create_corpus_df(spark, upper), model)
    )
    assert [row[1] for row in rows] == list(SYLLABLES_BY_LANGUAGE)
    assert rows == collect_sorted_rows(
        identify_languages(create_corpus_df(spark, lower), model)
    )


def test_filter_keeps_mixed_known_languages_and_drops_unknown_languages(spark, model):
    rng = random.Random(4)
    mixed_text = " ".join(
        random_text(rng, 300, syllables) for syllables in SYLLABLES_BY_LANGUAGE.values()
    )
    unknown_texts = [
        random_text(rng, 80, syllables) for syllables in ("qy wz px jf", "漢 字 文 語")
    ]
    docs = create_corpus_df(
        spark, list(enumerate([mixed_text, *unknown_texts, rng.randbytes(300).hex()]))
    )
    assert collect_sorted_rows(
        filter_identified_documents(docs, model).select("doc_id")
    ) == [(0,)]
    assert (
        collect_sorted_rows(filter_identified_documents(docs, model, min_score=0.5))
        == []
    )


def test_training_is_independent_of_row_order(labelled, model):
    retrained = fit_language_model(
        labelled.repartition(5, length("text")), max_examples=60
    )
    assert all(
        map(np.array_equal, retrained.network.parameters(), model.network.parameters())
    )


def test_learns_language_with_only_duplicate_examples(spark):
    docs = create_df(
        spark, lang=["aa", "bb"] * 500, text=["kalo misu", "schein berung"] * 500
    )
    assert fit_language_model(docs, max_examples=2).languages == ["aa", "bb"]


def test_handles_edge_case_documents(spark, model):
    docs = create_corpus_df(spark, edge_case_documents())
    rows = collect_sorted_rows(identify_languages(docs, model))
    assert len(rows) == len(edge_case_documents())
    assert all(0 <= score <= known_score <= 1 for _, _, score, known_score in rows)
    expected_undetermined = [
        (doc_id, "und", 0.0, 0.0) for doc_id in (None, 900, 901, 902, 904)
    ]
    assert [row for row in rows if row[1] == "und"] == expected_undetermined
    assert len({row for row in rows if row[0] == 905}) == 1


def test_untrained_model_predicts_undetermined_and_keeps_text_with_letters(
    spark, model
):
    docs = create_corpus_df(spark, [(1, "words"), (2, "123")]).withColumn(
        "lang", lit(None)
    )
    untrained = fit_language_model(docs)
    assert collect_sorted_rows(identify_languages(docs, untrained)) == [
        (1, "und", 0.0, 0.0),
        (2, "und", 0.0, 0.0),
    ]
    assert collect_sorted_rows(
        filter_identified_documents(docs, untrained).select("doc_id")
    ) == [(1,)]
    assert (
        collect_sorted_rows(identify_languages(create_corpus_df(spark, []), model))
        == []
    )
