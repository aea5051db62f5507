"""Queries that run each corpus operator with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from channelmill.llm import toxicity
from channelmill.llm.byte_bpe import ByteBPE
from channelmill.llm.chat import rotate_perspectives, with_loss_masks
from channelmill.llm.corpus import DOCUMENT_KEY_COLUMNS, text_or_empty
from channelmill.llm.embedding_dedup import find_embedding_duplicates
from channelmill.llm.exact_dedup import WHITE_SPACE, find_exact_duplicates
from channelmill.llm.language_id import fit_language_model, identify_languages
from channelmill.llm.licenses import scan_licenses
from channelmill.llm.packing import pack_documents
from channelmill.llm.sentence_pieces import PieceModel, encode_documents
from channelmill.llm.simhash import find_simhash_duplicates
from channelmill.llm.substring_dedup import remove_duplicate_substrings


def _read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents held out from training for evaluation. Null ids belong to no fold."""
    doc_fold = crc32(col("doc_id").cast("string")) % n_folds
    return doc_fold.eqNullSafe(fold).alias("held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with evidence, after training on two thirds of the labels."""
    held_out = _is_held_out(n_folds=3, fold=1)
    train_labels = _read_table(spark, data_dir, "labels").where(~held_out)
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = toxicity.score_toxicity(_read_table(spark, data_dir), train_labels)
    return scored.select(
        "doc_id", held_out, "score", predicted, "vote", "terms", "neighbours"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(_read_table(spark, data_dir, "embeddings"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = encode_documents(_read_table(spark, data_dir), PieceModel.from_file())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language after training on three quarters of the documents."""
    docs = _read_table(spark, data_dir)
    held_out = _is_held_out(n_folds=4, fold=2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group at Hamming distance <= 3."""
    return find_simhash_duplicates(_read_table(spark, data_dir)).drop(
        *DOCUMENT_KEY_COLUMNS
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each conversation from every participant's perspective and add loss masks."""
    examples = rotate_perspectives(_read_table(spark, data_dir, "conversations"))
    return with_loss_masks(examples, ByteBPE.from_file())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 20-word spans and return word counts and a hash of the remaining text."""
    cleaned = remove_duplicate_substrings(
        _read_table(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = trim(regexp_replace(text_or_empty(), WHITE_SPACE, " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and how restrictive they are."""
    return scan_licenses(_read_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(_read_table(spark, data_dir), ByteBPE.from_file())
    checksum = crc32("token_ids").alias("ids_crc32")
    position_columns = ["sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical up to whitespace and flag the one to keep per group."""
    return find_exact_duplicates(_read_table(spark, data_dir)).drop(
        *DOCUMENT_KEY_COLUMNS
    )
