"""Latent Dirichlet allocation (LDA) by expectation maximisation (EM), without shuffling documents.

This is the same model as MLlib's `LDA(optimizer="em")`, which shuffles every document's topic
weights on every iteration. Here they are co-located with the document's terms, and each task
shuffles only one partial sum per topic and term. All matrices have one row per topic.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType, DoubleType, StructType

from channelmill.sources.scratch import materialize, create_scratch_folder

# Pickle this module by value, so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of terms a task processes at a time. Documents are never split across blocks.
TERMS_PER_BLOCK = 2**14
# Checkpoint interval: at most this many iterations are recomputed after an executor is lost.
ITERATIONS_PER_SAVE = 10
# A document has converged once the mean absolute change in its topic weights is at most this.
TOLERANCE = 1e-3

# A batch of documents: keys, terms per document, concatenated terms and concatenated weights.
Block = tuple[list, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Lda:
    """LDA estimator and its hyperparameters. For both Dirichlet priors, 1 means no smoothing."""

    n_topics: int
    n_terms: int
    topics_prior: float
    words_prior: float
    iterations: int
    seed: int

    def fit(self, documents: DataFrame, key: str) -> tuple[DataFrame, np.ndarray]:
        """Return each document's `key` and topic `mix`, and each topic's terms by descending weight.

        Each document must have one or more distinct `terms` below `n_terms` and positive `weights`.
        """
        spark = documents.sparkSession
        distinct_terms = documents.select(explode("terms")).distinct().collect()
        vocabulary = np.sort([term for (term,) in distinct_terms])
        rows = documents.select(key, "terms", "weights").rdd
        state = rows.mapPartitionsWithIndex(partial(self._start, vocabulary))
        with ExitStack() as cache_stack, ExitStack() as broadcast_stack:

            def broadcast_model(model: np.ndarray) -> Broadcast:
                broadcast = spark.sparkContext.broadcast(model)
                broadcast_stack.callback(broadcast.destroy)
                return broadcast

            def persist_and_aggregate(state: RDD) -> np.ndarray:
                cache_stack.callback(
                    state.persist(StorageLevel.MEMORY_AND_DISK).unpersist
                )
                return _topic_term_counts(state)

            counts = persist_and_aggregate(state)
            for iteration in range(self.iterations):
                previous_state, blocks = state, _get_blocks(state)
                if iteration and iteration % ITERATIONS_PER_SAVE == 0:
                    blocks = _checkpoint_blocks(spark, blocks)
                    broadcast_stack.close()
                state = blocks.mapPartitions(
                    partial(self._improve, broadcast_model(self._smoothed(counts)))
                )
                counts = persist_and_aggregate(state)
                previous_state.unpersist()

            topic_mixes = (
                _get_blocks(state)
                .keys()
                .flatMap(
                    partial(
                        self._mixes, broadcast_model(_exp_dirichlet_expectation(counts))
                    )
                )
            )
            schema = StructType([documents.schema[key]]).add(
                "mix", ArrayType(DoubleType())
            )
            ranked_terms = vocabulary[np.argsort(-counts, kind="stable")]
            return (
                materialize(spark.createDataFrame(topic_mixes, schema), "topic-mixes"),
                ranked_terms,
            )

    def _smoothed(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed probability of each term given each topic."""
        pseudo_count = self.words_prior - 1
        return (counts + pseudo_count) / (
            counts.sum(axis=1, keepdims=True) + self.n_terms * pseudo_count
        )

    def _start(
        self, vocabulary: np.ndarray, partition_index: int, rows: Iterable[Row]
    ) -> Iterator:
        """Initialise a partition's state with random term-to-topic assignments."""
        sample_uniform = _java_uniform_sampler(self.seed + partition_index)
        scored_blocks = (
            (
                block,
                sample_uniform(len(block[2]) * self.n_topics)
                .reshape(-1, self.n_topics)
                .T.copy(),
            )
            for block in _pack_blocks(rows, vocabulary)
        )
        return self._assign(scored_blocks, len(vocabulary))

    def _improve(
        self, model: Broadcast, blocks: Iterable[tuple[Block, np.ndarray]]
    ) -> Iterator:
        """Run one EM iteration on a partition and return its next state.

        A topic's score is its term probability times its smoothed weight in the document.
        """

        def score_topics(block: Block, doc_topics: np.ndarray) -> np.ndarray:
            _, lengths, terms, _ = block
            scores = model.value.take(terms, axis=1)
            scores *= np.repeat(doc_topics + (self.topics_prior - 1), lengths, axis=1)
            return scores

        scored_blocks = (
            (block, score_topics(block, doc_topics)) for block, doc_topics in blocks
        )
        return self._assign(scored_blocks, model.value.shape[1])

    def _assign(
        self, scored_blocks: Iterable[tuple[Block, np.ndarray]], vocab_size: int
    ) -> Iterator:
        """Distribute each term weight across topics by score, then sum by document and by term."""
        counts = np.zeros((self.n_topics, vocab_size))
        for block, scores in scored_blocks:
            _, lengths, terms, weights = block
            scores *= weights / scores.sum(axis=0)
            term_indices = terms.astype(np.intp)
            # Without the view, `add.at` is many times slower on unpickled arrays.
            for topic_counts, topic_weights in zip(counts, scores.view(np.float64)):
                np.add.at(topic_counts, term_indices, topic_weights)
            yield "block", (block, _sum_per_document(scores, lengths))
        for topic_entry in enumerate(counts):
            yield "counts", topic_entry

    def _mixes(self, model: Broadcast, block: Block) -> Iterator[tuple]:
        """Return each document's key and topic distribution, using variational inference."""
        keys, lengths, terms, weights = block
        term_scores = model.value.take(terms, axis=1)
        doc_topics = np.ones((self.n_topics, len(keys)))
        doc_indices = np.arange(len(keys))
        is_active = np.full(len(keys), True)
        while is_active.any():
            # Dropping converged documents copies the rest, so wait until it saves enough work.
            if lengths[is_active].sum() < 0.75 * len(weights):
                term_mask = np.repeat(is_active, lengths)
                term_scores = term_scores.compress(term_mask, axis=1)
                weights = weights[term_mask]
                doc_indices = doc_indices[is_active]
                lengths = lengths[is_active]
                is_active = is_active[is_active]
            previous = doc_topics[:, doc_indices]
            topic_scores = np.exp(_digamma(previous))
            normaliser = (
                np.einsum(
                    "ij,ij->j", term_scores, np.repeat(topic_scores, lengths, axis=1)
                )
                + 1e-100
            )
            updated = (
                topic_scores
                * _sum_per_document(term_scores * (weights / normaliser), lengths)
                + self.topics_prior
            )
            doc_topics[:, doc_indices[is_active]] = updated[:, is_active]
            is_active &= np.abs(updated - previous).mean(axis=0) > TOLERANCE
        return zip(keys, (doc_topics / doc_topics.sum(axis=0)).T.tolist())


def _pack_blocks(rows: Iterable[Row], vocabulary: np.ndarray) -> Iterator[Block]:
    """Batch documents into blocks, encoding each term as its index in the vocabulary."""
    rows = iter(rows)
    while True:
        keys, lengths, terms, weights = [], [], [], []
        for key, doc_terms, doc_weights in rows:
            keys.append(key)
            lengths.append(len(doc_terms))
            terms += doc_terms
            weights += doc_weights
            if len(terms) >= TERMS_PER_BLOCK:
                break
        if not keys:
            return
        term_indices = vocabulary.searchsorted(terms).astype(np.int32)
        yield keys, np.array(lengths), term_indices, np.array(weights)


def _get_blocks(state: RDD) -> RDD:
    """Return each block paired with its documents' topic weights."""
    return state.filter(lambda entry: entry[0] == "block").values()


def _topic_term_counts(state: RDD) -> np.ndarray:
    """Return the topic-term count matrix, summed over all partitions."""
    partial_counts = state.filter(lambda entry: entry[0] == "counts").values()
    total_counts = partial_counts.reduceByKey(
        np.add, math.isqrt(state.getNumPartitions())
    )
    counts = total_counts.collectAsMap()
    total_counts.cleanShuffleDependencies()
    return np.stack([counts[topic] for topic in sorted(counts)])


def _checkpoint_blocks(spark: SparkSession, blocks: RDD) -> RDD:
    """Truncate the blocks' lineage by writing them to shared scratch storage and reloading them."""
    sc = spark.sparkContext
    path = f"{create_scratch_folder(spark, 'topic-state')}/blocks"
    blocks.saveAsPickleFile(path, batchSize=1)
    n_partitions = max(blocks.getNumPartitions(), sc.defaultParallelism)
    return sc.pickleFile(path, minPartitions=1).coalesce(n_partitions)


def _sum_per_document(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths.cumsum() - lengths, axis=1)


def _exp_dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Return exp(E[log X]) for X ~ Dirichlet(row), for each row of `weights`."""
    return np.exp(_digamma(weights) - _digamma(weights.sum(axis=1, keepdims=True)))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using the asymptotic series at x + 6 and the recurrence back to x."""
    shifted = x + 6
    inv_sq = 1 / (shifted * shifted)
    series = inv_sq * (
        1 / 12
        - inv_sq * (1 / 120 - inv_sq * (1 / 252 - inv_sq * (1 / 240 - inv_sq / 132)))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (x + step) for step in range(6))
    )


def _java_uniform_sampler(seed: int) -> Callable[[int], np.ndarray]:
    """Return a sampler matching `java.util.Random.nextDouble`, to reproduce MLlib's topics."""
    multiplier, increment, mask = 0x5DEECE66D, 11, 2**48 - 1
    state = np.uint64((seed ^ multiplier) & mask)

    def next_doubles(n: int) -> np.ndarray:
        nonlocal state
        powers = np.full(2 * n, multiplier, np.uint64).cumprod()
        states = (powers * state + (powers.cumsum() - powers + 1) * increment) & mask
        state = states[-1]
        return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53

    return next_doubles
