"""Score texts for toxicity with a k-nearest-neighbours classifier on TF-IDF cosine similarity.

With the full vocabulary, nearest neighbours match on topic and language rather than toxicity. The
features are therefore limited to terms that discriminate between the labels, plus one feature for
text length, which places a text with no discriminative terms closest to the clean examples.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    make_valid_utf8,
    xxhash64,
)

from channelmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_batches,
    expand_word_indices,
    iter_text_slices,
)
from channelmill.llm.block_max import SparseRows
from channelmill.llm.corpus import doc_id, text_or_empty
from channelmill.llm.neighbour_votes import Calibration, KnnClassifier
from channelmill.operators.groups import first_per_key
from channelmill.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_TERMS = 50_000
NUM_NEIGHBOURS = 15
TOXICITY_THRESHOLD = 0.7
CALIBRATION_FOLDS = 10

# Longer words also emit a prefix of this many characters as a stem, to match unseen inflections.
STEM_LENGTH = 6

# Critical value of the G-test for a 2x2 contingency table at p = 0.001.
G_TEST_CRITICAL_VALUE = 10.83
BATCH_BYTES = 2 * 2**20

_SCORE_SCHEMA = (
    "doc_id long, score double, vote double, terms array<string>, "
    "neighbours array<struct<doc_id long, cosine double, toxic int>>"
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    k: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Return each row's `doc_id`, calibrated `score`, raw `vote`, `terms` and `neighbours`.

    `labels` marks some ids of `docs` as `toxic` (1) or clean (0). The classifier is trained on at
    most `max_examples` of them, sampled by hash, and uses at most the `max_terms` most
    discriminative terms. Document frequencies are computed over all of `docs`.

    A null text is treated as empty and scores like any text with no discriminative terms. Label
    rows containing a null are ignored, an id with conflicting labels is toxic, and with no labels
    all scores are near 0. Identical texts get identical scores, including duplicate rows and rows
    with null ids. Ties between examples are broken by content. Texts are never truncated, other
    columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    sample = _sample_labelled_texts(texts, labels, max_examples)
    vocabulary = _select_discriminative_terms(sample, max_terms)
    doc_term_counts = materialize(
        texts.select("doc_id", _term_counts(vocabulary)), "term-counts"
    )
    idf = _compute_idf(doc_term_counts, len(vocabulary))

    examples = sample.select(
        "doc_id", "toxic", "digest", _term_counts(vocabulary)
    ).toArrow()
    examples = examples.sort_by(
        [(name, "ascending") for name in ("digest", "toxic", "doc_id")]
    )
    ids = examples["doc_id"].to_numpy()
    toxic = examples["toxic"].to_numpy()
    counts = _to_sparse_rows(examples["counts"].combine_chunks())
    classifier = KnnClassifier(counts, toxic, idf, k)
    calibrate = Calibration.fit(_out_of_fold_scores(counts, toxic, idf, k), toxic)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_counts = _to_sparse_rows(batch["counts"])
        votes = classifier.vote(batch_counts)
        has_neighbour = votes.examples >= 0
        neighbour_indices = votes.examples[has_neighbour]
        neighbours = pa.StructArray.from_arrays(
            [
                ids[neighbour_indices],
                votes.cosines[has_neighbour],
                toxic[neighbour_indices],
            ],
            ["doc_id", "cosine", "toxic"],
        )
        matched_terms = batch_counts.where(batch_counts.terms < len(vocabulary))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": calibrate(votes.share),
                "vote": votes.share,
                "terms": to_list_array(
                    vocabulary.take(matched_terms.terms), matched_terms.offsets
                ),
                "neighbours": to_list_array(
                    neighbours, lengths_to_offsets(has_neighbour.sum(axis=1))
                ),
            }
        )

    return doc_term_counts.mapInArrow(
        lambda batches: map(score_batch, batches), _SCORE_SCHEMA
    )


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled ids and return at most one text per id.

    The sampled ids are small enough to broadcast, which avoids shuffling the corpus. Texts are
    deduplicated, otherwise every rare word in a repeated toxic text would look discriminative.
    """
    sampled_labels = (
        labels.select(
            doc_id(), (col("toxic").cast("int") != 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
        "digest", xxhash64("text")
    )
    one_per_id = first_per_key(sample, ["doc_id"], ["digest"])
    return materialize(
        first_per_key(one_per_id, ["digest", "toxic"], ["doc_id"]), "examples"
    )


def _compute_g_statistic(
    in_toxic: np.ndarray, in_clean: np.ndarray, n_toxic: int, n_clean: int
) -> np.ndarray:
    """Return each term's G statistic, or 0 if its toxic rate is below (base rate + 1) / 2."""
    observed = np.array(
        [[in_toxic, in_clean], [n_toxic - in_toxic, n_clean - in_clean]], float
    )
    n_examples = max(n_toxic + n_clean, 1)
    expected = (
        observed.sum(axis=1, keepdims=True)
        * observed.sum(axis=0, keepdims=True)
        / n_examples
    )
    statistic = 2 * (observed * np.log(observed.clip(1e-9) / expected.clip(1e-9))).sum(
        axis=(0, 1)
    )
    return statistic * (
        2 * in_toxic >= (in_toxic + in_clean) * (1 + n_toxic / n_examples)
    )


def _compute_min_g_statistic(n_toxic: int, n_clean: int) -> float:
    """Return the G statistic threshold for selecting a term.

    This is the critical value, lowered for samples so small that even a perfectly discriminative
    term would barely reach it.
    """
    max_statistic = _compute_g_statistic(
        np.array([n_toxic]), np.array([0]), n_toxic, n_clean
    )[0]
    return min(G_TEST_CRITICAL_VALUE, float(max_statistic) / 3)


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    class_counts = dict(sample.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(1, 0)
    n_clean = class_counts.get(0, 0)

    def count_docs_by_label(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, encoded_texts = _encode_terms(batch["text"])
        row_indices, term_ids, _ = _count_term_occurrences(encoded_texts, len(terms))
        counts_by_label = np.bincount(
            2 * term_ids + batch["toxic"].to_numpy()[row_indices],
            minlength=2 * len(terms),
        )
        in_clean, in_toxic = counts_by_label.reshape(-1, 2).T
        return pa.record_batch(
            {"term": terms, "in_toxic": in_toxic, "in_clean": in_clean}
        )

    @arrow_udf("double")
    def g_statistic_udf(in_toxic: pa.Array, in_clean: pa.Array) -> pa.Array:
        return pa.array(
            _compute_g_statistic(
                in_toxic.to_numpy(), in_clean.to_numpy(), n_toxic, n_clean
            )
        )

    partial_counts = sample.mapInArrow(
        lambda batches: map(count_docs_by_label, split_batches(batches, BATCH_BYTES)),
        "term string, in_toxic long, in_clean long",
    )
    top_terms = (
        partial_counts.groupBy("term")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .where("in_toxic > 0")
        .withColumn("strength", g_statistic_udf("in_toxic", "in_clean"))
        .where(col("strength") > _compute_min_g_statistic(n_toxic, n_clean))
        .orderBy(desc("strength"), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _encode_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, pa.ListArray]:
    """Return the vocabulary and each text encoded as indices into it.

    Terms are lowercased words and their stems. If `vocabulary` is given, other terms are dropped;
    otherwise it is built from `texts`.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.values.dictionary_encode()
    token_words = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM\pN]+"
    )
    words = token_words.values
    word_lengths = pc.utf8_length(token_words.values).to_numpy()
    stems = pc.utf8_replace_slice(words, STEM_LENGTH, 2**31 - 1, "*")
    terms = pa.concat_arrays([words, stems]).cast(pa.string())
    vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
    indices = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().reshape(2, -1).T
    is_valid = (indices >= 0) & (word_lengths[:, None] > [0, STEM_LENGTH])
    token_term_ids = to_list_array(
        indices[is_valid], lengths_to_offsets(is_valid.sum(axis=1))[token_words.offsets]
    )
    return vocabulary, expand_word_indices(
        to_list_array(encoded_tokens.indices, tokens.offsets), token_term_ids
    )


def _count_term_occurrences(
    encoded_texts: pa.ListArray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and count of each distinct (row, term) pair, sorted."""
    pairs = (
        pc.list_parent_indices(encoded_texts).to_numpy() * n_terms
        + encoded_texts.values.to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return *np.divmod(pairs, max(n_terms, 1)), counts


def _term_counts(vocabulary: pa.Array) -> Column:
    """Return a column of term counts per text. Index `len(vocabulary)` holds the word count."""

    def count_terms(texts: pa.Array) -> pa.Array:
        row_indices, term_ids, counts = _count_term_occurrences(
            _encode_terms(texts, vocabulary)[1], len(vocabulary)
        )
        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        n_words = pc.count_substring(texts, " ").to_numpy() + 1
        entries = [
            np.insert(term_ids, offsets[1:], len(vocabulary)),
            np.insert(counts, offsets[1:], n_words),
        ]
        entries = pa.StructArray.from_arrays(entries, ["term", "n"])
        return to_list_array(entries, offsets + np.arange(len(offsets)))

    @arrow_udf("array<struct<term long, n long>>")
    def term_counts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [count_terms(texts[rows]) for rows in iter_text_slices(texts, BATCH_BYTES)]
        )

    return term_counts_udf("text").alias("counts")


def _to_sparse_rows(counts: pa.ListArray) -> SparseRows:
    terms, values = map(np.asarray, counts.flatten().flatten())
    return SparseRows(
        lengths_to_offsets(counts.value_lengths().to_numpy()), terms, values
    )


def _compute_idf(doc_term_counts: DataFrame, n_terms: int) -> np.ndarray:
    frequencies = (
        doc_term_counts.select(explode("counts.term")).groupBy("col").count().toArrow()
    )
    doc_freq = np.bincount(*map(np.asarray, frequencies), minlength=n_terms + 1)
    return 1 + np.log((doc_freq[-1] + 1) / (doc_freq + 1))


def _out_of_fold_scores(
    counts: SparseRows, toxic: np.ndarray, idf: np.ndarray, k: int
) -> np.ndarray:
    """Return each example's out-of-fold vote, reselecting terms on the training folds only."""
    scores = np.zeros(len(toxic))
    fold_ids = np.arange(len(toxic)) % CALIBRATION_FOLDS
    for fold in np.unique(fold_ids):
        test_rows, train_rows = np.flatnonzero(fold_ids == fold), np.flatnonzero(
            fold_ids != fold
        )
        by_label = [
            counts.take(train_rows[toxic[train_rows] == label]) for label in (1, 0)
        ]
        doc_freqs = [np.bincount(rows.terms, minlength=len(idf)) for rows in by_label]
        is_selected = _compute_g_statistic(
            *doc_freqs, *map(len, by_label)
        ) > _compute_min_g_statistic(*map(len, by_label))
        is_selected[-1] = True
        selected_counts = counts.where(is_selected[counts.terms])
        classifier = KnnClassifier(
            selected_counts.take(train_rows), toxic[train_rows], idf, k
        )
        scores[test_rows] = classifier.vote(selected_counts.take(test_rows)).share
    return scores
