"""Tests that LDA matches MLlib and its shuffle size per iteration is independent of corpus size."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from channelmill.models import lda
from tests.support import collect_sorted_rows

MODEL = lda.Lda(
    n_topics=3, n_terms=100, topics_prior=1.1, words_prior=1.01, iterations=12, seed=5
)
SCHEMA = "id long, terms array<int>, weights array<double>"


def make_bow_corpus(n_docs):
    """Yield documents of varying length from three overlapping topics, using only even term IDs."""
    rng = np.random.default_rng(1)
    for doc_id in range(n_docs):
        terms = np.unique(
            2 * (doc_id % 3 * 10 + rng.integers(14, size=1 + doc_id % 13))
        )
        yield doc_id, terms.tolist(), rng.uniform(0.5, 9, len(terms)).tolist()


def test_top_terms_and_topic_distributions_match_mllib(spark, monkeypatch):
    monkeypatch.setattr(lda, "TERMS_PER_BLOCK", 50)
    documents = spark.sparkContext.parallelize(list(make_bow_corpus(120)), 4).filter(
        lambda doc: doc[0] < 90
    )
    distributions, top_terms = MODEL.fit(documents.toDF(SCHEMA), "id")

    vectors = documents.map(lambda doc: (doc[0], Vectors.sparse(100, *doc[1:])))
    vectors = vectors.toDF(["id", "features"])
    priors = {"docConcentration": [1.1], "topicConcentration": 1.01}
    mllib_model = LDA(k=3, optimizer="em", maxIter=12, seed=5, **priors).fit(vectors)
    assert top_terms[:, :8].tolist() == [
        terms for _, terms, _ in collect_sorted_rows(mllib_model.describeTopics(8))
    ]
    expected = {
        row.id: list(row.topicDistribution)
        for row in mllib_model.transform(vectors).collect()
    }
    # MLlib infers each distribution from an unseeded initialization and stops at a convergence tolerance.
    assert dict(collect_sorted_rows(distributions)) == {
        doc_id: pytest.approx(dist, abs=5e-3) for doc_id, dist in expected.items()
    }


def test_shuffle_size_is_independent_of_document_count(spark, monkeypatch):
    original_reduce_by_key = RDD.reduceByKey
    shuffle_sizes = []

    def spy_reduce_by_key(rdd, *args):
        shuffle_sizes.append(rdd.map(lambda pair: len(pickle.dumps(pair))).sum())
        return original_reduce_by_key(rdd, *args)

    monkeypatch.setattr(RDD, "reduceByKey", spy_reduce_by_key)
    for n_docs in (200, 4000):
        documents = spark.sparkContext.parallelize(
            list(make_bow_corpus(n_docs)), 2
        ).toDF(SCHEMA)
        distributions, _ = replace(MODEL, iterations=2).fit(documents, "id")
        assert distributions.count() == n_docs
    assert shuffle_sizes == [shuffle_sizes[0]] * 6
