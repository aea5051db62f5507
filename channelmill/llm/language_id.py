"""Document-level language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from channelmill.llm.arrays import flatten_to_bytes, concat_ranges, iter_text_slices
from channelmill.llm.byte_cnn import IS_LETTER_BYTE, ByteCNN, extract_windows, train
from channelmill.llm.corpus import doc_id, text_or_empty
from channelmill.operators.groups import top_k_per_key

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_EXAMPLES = 8_000
EXCERPT_BYTES = 1_024
MIN_KNOWN_SCORE = 0.4

_PREDICTION_SCHEMA = "struct<lang_pred string, score double, known double>"


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one class per language, plus a final class for out-of-distribution text.

    `network` is None if there was no labelled training data.
    """

    languages: list[str]
    network: ByteCNN | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities averaged over each text's windows, weighted by letter count."""
        data, offsets = flatten_to_bytes(texts)
        n_windows = np.maximum(-(-np.diff(offsets) // WINDOW_BYTES), 1)
        text_idx = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_idx] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        windows = extract_windows(
            data, starts, offsets[text_idx + 1] - starts, WINDOW_BYTES
        )
        weights = (
            np.count_nonzero(IS_LETTER_BYTE.take(windows), axis=1, keepdims=True) + 1e-3
        )
        weighted_probs = self.network.probabilities(windows) * weights
        totals = np.add.reduceat(weighted_probs, np.cumsum(n_windows) - n_windows)
        return totals / totals.sum(axis=1, keepdims=True)

    def prediction(self) -> Column:
        """Return a struct of `lang_pred`, `score` and `known` predicted from the `text` column."""
        undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(0.0)).cast(
            _PREDICTION_SCHEMA
        )
        if not self.languages:
            return undetermined

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            probs = np.zeros((len(texts), len(self.languages)))
            for batch in iter_text_slices(texts):
                probs[batch] = self.probabilities(texts[batch])[:, :-1]
            top_prediction = [
                pa.array(self.languages).take(probs.argmax(axis=1)),
                probs.max(axis=1),
            ]
            known_score = probs.sum(axis=1).clip(max=1)
            return pa.StructArray.from_arrays(
                [*top_prediction, known_score], ["lang_pred", "score", "known"]
            )

        return when(_has_letter(), predict(_lower_case_bytes())).otherwise(undetermined)


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_examples` documents, stratified by language.

    Each document contributes an excerpt of up to `EXCERPT_BYTES`, which also bounds the sample size
    in bytes. Document and excerpt selection depend only on the hash of the text. Documents with a
    null `lang` or no letters are skipped.
    """
    labelled = docs.where(isnotnull("lang") & _has_letter()).select(
        col("lang").cast("string"), _lower_case_bytes()
    )
    counts = dict(labelled.groupBy("lang").count().take(max_examples + 1))
    if not counts:
        return LanguageModel([], None)
    if len(counts) > max_examples:
        raise ValueError(
            f"{max_examples} examples are too few to have one of every language"
        )

    # Pre-filter by hash to about twice the per-language quota, so that few excerpts need sorting.
    quota = max_examples // len(counts)
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    count_by_lang = create_map(
        *(lit(value) for pair in counts.items() for value in pair)
    )
    excerpt_start = 1 + text_hash % greatest(length("text") - EXCERPT_BYTES + 1, lit(1))
    excerpts = labelled.select(
        "lang",
        text_hash.alias("draw"),
        substring("text", excerpt_start.cast("int"), lit(EXCERPT_BYTES)).alias("text"),
    )
    is_candidate = col("draw") / 2.0**63 * count_by_lang[col("lang")] <= 2 * quota
    sample = top_k_per_key(
        excerpts.where(is_candidate), ["lang"], ["draw"], quota
    ).toArrow()
    if missing_langs := counts.keys() - set(sample["lang"].to_pylist()):
        fallback_sample = top_k_per_key(
            excerpts.where(col("lang").isin(missing_langs)), ["lang"], ["draw"], 1
        )
        sample = pa.concat_tables([sample, fallback_sample.toArrow()])

    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = train(
        *flatten_to_bytes(sample["text"].combine_chunks()), labels, WINDOW_BYTES
    )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, most likely language `lang_pred`, its `score`, and `known`.

    `known` is the total probability of all trained languages. It is high for text that mixes them,
    and low for gibberish and unseen scripts. Prediction is case-insensitive.

    Text that is null or has no letters gets `und` with zero scores, as does all text if the model
    had no training data. Ties are broken alphabetically. Rows are scored independently, including
    duplicates and rows with a null id. Texts are never truncated, other columns are ignored, and
    empty input produces empty output. No shuffle is required.
    """
    return docs.select(doc_id(), model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_known: float = MIN_KNOWN_SCORE,
    min_score: float = 0.0,
) -> DataFrame:
    """Keep rows whose text contains a letter and has a `known` score of at least `min_known`.

    All columns are preserved. Text that mixes trained languages is kept, unless `min_score` is set
    to require a dominant language. An untrained model only drops texts that have no letters.
    """
    if not model.languages:
        return docs.where(_has_letter())
    prediction = model.prediction()
    return docs.where(
        _has_letter()
        & (prediction.known >= min_known)
        & (prediction.score >= min_score)
    )


def _lower_case_bytes() -> Column:
    return lower(text_or_empty()).cast("binary").alias("text")


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")
