"""Turn raw documents into packed training sequences: filter by language, deduplicate, pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Extra columns pass through regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from channelmill.llm.byte_bpe import ByteBPE
from channelmill.llm.corpus import filter_documents_by_key
from channelmill.llm.exact_dedup import find_exact_duplicates
from channelmill.llm.language_id import fit_language_model, filter_identified_documents
from channelmill.llm.packing import pack_documents
from channelmill.llm.simhash import find_simhash_duplicates
from channelmill.llm.substring_dedup import remove_duplicate_substrings
from channelmill.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The model is trained on rows with a `lang` label. Texts that mix known languages are retained,
    and retained rows are not modified.
    """
    return filter_identified_documents(docs, fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are equal up to whitespace, keeping the longest, then the lowest ID.

    Null texts are treated as empty, null IDs sort last, and duplicate rows are kept once.
    """
    return filter_documents_by_key(docs, find_exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the row with the lowest ID in each cluster.

    Null and wordless texts form one cluster, null IDs sort last, and duplicate rows are kept once.
    """
    return filter_documents_by_key(docs, find_simhash_duplicates(docs).where("kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occurred earlier, and drop documents that become empty as a result.

    `n_chars` is recomputed for modified texts. All other rows, including null and empty texts, are
    unchanged.
    """
    deduped_df = remove_duplicate_substrings(docs).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = expr("IF(n_removed > 0, length(text), others.n_chars)")
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return deduped_df.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row (null text as empty) and pack the chunks into 1024-token sequences."""
    return pack_documents(docs, ByteBPE.from_file()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
