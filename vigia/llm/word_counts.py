"""Exact word counts for a corpus, and the unigram baseline used to evaluate language models.

Each text is tokenized into ASCII-lowercased words followed by one end-of-text token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from vigia.llm.batches import to_list_array, slices, to_struct_array, make_text_udf
from vigia.llm.tables import sanitized_text
from vigia.llm.words import TokenizedTexts, hash_strings
from vigia.operators.joins import lookup_join
from vigia.sources.scratch import materialize, materialize_with_metrics

# Additive smoothing, applied to every count including the single out-of-vocabulary class.
PSEUDO_COUNT = 0.5

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_MAX_COMMON_WORD_LENGTH = 64


@dataclass(frozen=True)
class WordCounts:
    """A materialized table of `word` and `count`, with total `tokens` and distinct `types`."""

    table: DataFrame
    tokens: int
    types: int

    @classmethod
    def of(cls, docs: DataFrame) -> WordCounts:
        """Count the tokens in all rows; a null or empty text counts as one end-of-text token."""
        partial_counts = docs.select(sanitized_text()).mapInArrow(
            _count_words_per_batch, "word string, count long"
        )
        table, metrics = materialize_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
            tokens=F.sum("count"),
            types=count("*"),
        )
        return cls(table, metrics["tokens"] or 0, metrics["types"])

    def scored(self, docs: DataFrame, *, common_words: int = 300_000) -> DataFrame:
        """Return `docs` with `text` dropped and `n_tokens`, `n_known` and `base_score` added.

        The score sums log10((c + 0.5) / (tokens + 0.5 * (types + 1))) over a text's tokens, where
        c is the token's count; it is known if c > 0. Existing columns of those names are replaced.

        At most `common_words` short words are broadcast. The rest are looked up with a join, where
        they are too rare to cause skew. The result does not depend on `common_words`.
        """
        common = docs.sparkSession.sparkContext.broadcast(self._commonest(common_words))
        schema = "n_tokens long, known long, logs double, rare array<string>"
        common_scores = make_text_udf(partial(_score_common_words, common), schema)(
            sanitized_text()
        )
        partial_scores = materialize(
            docs.withColumn("text", common_scores)
            .select(struct("*").alias("own"))
            .select("own.text.*", col("own").withField("text", lit(0)).alias("own"))
            .withColumn("row", monotonically_increasing_id()),
            "common-word-sums",
        )
        # Rare words were scored as out-of-vocabulary, so only the known ones need correcting.
        rare_scores = (
            lookup_join(
                partial_scores.select("row", explode("rare").alias("word")),
                self.table,
                "word",
                "inner",
            )
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") / PSEUDO_COUNT + 1)).alias("rare_logs"),
            )
        )
        log_normalizer = math.log10(self.tokens + PSEUDO_COUNT * (self.types + 1))
        output_columns = {
            "n_tokens": col("n_tokens"),
            "n_known": col("known") + zeroifnull("rare_known"),
            "base_score": col("logs")
            + zeroifnull("rare_logs")
            - col("n_tokens") * log_normalizer,
        }
        record = col("own")
        for name, value in output_columns.items():
            record = record.withField(name, value)
        return (
            partial_scores.join(rare_scores, "row", "left")
            .select(record.alias("own"))
            .select("own.*")
            .drop("text")
        )

    def _commonest(self, max_words: int) -> pa.Table:
        """Return the most frequent short words, sorted by hash.

        The minimum count is the lowest power of two that selects at most `max_words` words.
        """
        short_words = self.table.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
        log_count = floor(log2("count"))
        histogram = dict(short_words.groupBy(log_count).count().collect())
        min_log_count = next(
            power
            for power in range(65)
            if sum(n for bucket, n in histogram.items() if bucket >= power) <= max_words
        )
        common = short_words.filter(log_count >= min_log_count).toArrow()
        return common.append_column("hash", [hash_strings(common["word"])]).sort_by(
            "hash"
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.lowered(texts)
    end_offsets = np.cumsum(words.counts)
    return TokenizedTexts(
        pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, end_offsets, len(words.vocabulary)),
        np.insert(words.owners, end_offsets, np.arange(len(texts))),
        words.counts + 1,
    )


def _count_words_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in map(_tokenize, slices(batch[0])):
            yield pa.record_batch(
                {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
            )


def _score_common_words(common: Broadcast, texts: pa.Array) -> pa.Array:
    tokens = _tokenize(texts)
    indices = np.searchsorted(
        common.value["hash"].to_numpy(), hash_strings(tokens.vocabulary)
    )
    candidates = common.value.take(pa.array(indices, mask=indices == len(common.value)))
    is_common = pc.equal(candidates["word"], tokens.vocabulary).fill_null(False)
    counts = pc.if_else(is_common, candidates["count"], 0).to_numpy()
    known_counts = tokens.totals((counts > 0).astype(np.int64))
    rare_words = tokens.vocabulary.take(tokens.codes[counts[tokens.codes] == 0])
    return to_struct_array(
        n_tokens=tokens.counts,
        known=known_counts,
        logs=tokens.totals(np.log10(counts + PSEUDO_COUNT)),
        rare=to_list_array(rare_words, tokens.counts - known_counts),
    )
