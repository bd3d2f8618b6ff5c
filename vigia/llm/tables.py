"""Corpus table readers, plus column expressions and join helpers shared by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from vigia.llm.batches import SLICE_BYTES

NUM_FOLDS = 5
# Folds held out from training: labels for quality models, and texts for language models.
LABEL_HOLDOUT_FOLD = 0
TEXT_HOLDOUT_FOLD = 1

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOOM_KEYS_PER_WORD = 4
_MAX_BLOOM_WORDS = 1 << 21


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`.

    Also set an Arrow batch size limit suited to long texts, unless the session already has one.
    At Spark's default of 64 MB, copies of a batch dominate task memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` and `text` of every document."""
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(LABEL_HOLDOUT_FOLD)
    )


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return `text`, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_digest() -> Column:
    """Return the first 128 bits of the sanitized text's SHA-256, for use as a join key."""
    return unhex(substring(sha2(sanitized_text(), 256), 1, 32))


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one `doc_id` and `good` row per labelled document; conflicts resolve to bad."""
    non_null_df = labels.select("doc_id", "quality").dropna()
    return non_null_df.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the `max_rows` rows with the lowest hashes. The rows of `df` must be distinct."""
    row_hash = xxhash64(*df.columns)
    # Prefilter by hash, or every partition would send its own top `max_rows` rows to a single task.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with a single bit set, selected by the low six bits of `bit_index`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    A broadcast Bloom filter of at most 2**21 words avoids shuffling wide rows that have no join
    match. If the keys exceed its capacity, the first DataFrame contains more false positives.
    """
    num_words = min(keys_df.count() // _BLOOM_KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
    word_index = pmod(xxhash64(key), lit(num_words))
    mask1, mask2, mask3 = (bit_mask(xxhash64(key, lit(seed))) for seed in range(3))
    key_mask = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(key_mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
