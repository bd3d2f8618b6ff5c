"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every n-gram is counted without pruning, so the filter grows with the corpus. It is built in shards
of about a megabyte, one task per shard. A filter within the size limit is broadcast and texts are
scored without a shuffle. A larger filter stays sharded, and the distinct keys of each batch of
texts are shuffled to the shards for lookup. Both strategies produce the same scores.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, octet_length, struct

from vigia.llm.batches import (
    to_binary_array,
    factorize,
    get_bytes_and_offsets,
    slices,
    make_text_udf,
)
from vigia.llm.frequency_filter import build_filter, probe_levels
from vigia.llm.ngrams import Ngrams, Smoothing
from vigia.llm.parcels import opened, materialize_text_batches
from vigia.llm.tables import sanitized_text
from vigia.llm.words import sorted_distinct
from vigia.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

NgramExtractor = Callable[[pa.Array], Ngrams]
Scorer = Callable[[Ngrams, Callable[[np.ndarray], np.ndarray]], np.ndarray]

DEFAULT_SMOOTHING = Smoothing()

_SHARDS_SCHEMA = "shard long, words binary, tokens long, types long"


@dataclass(frozen=True)
class BloomLanguageModel:
    """A materialized table of filter shards, with summary statistics of the training corpus."""

    table: DataFrame
    order: int
    shards: int
    filter_bytes: int
    tokens: int
    types: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 2, *, text_bytes_per_shard: int = 12 << 20
    ) -> BloomLanguageModel:
        """Train on the n-grams of every row, including duplicates. Null text is treated as empty."""
        if order < 1:
            raise ValueError("the order must be at least 1")
        texts = docs.select(sanitized_text().alias("text"))
        (total_bytes,) = texts.agg(F.sum(octet_length("text") + 1)).first()
        num_shards = (total_bytes or 0) * order // text_bytes_per_shard + 1
        count_ngrams = partial(
            _count_ngrams, partial(Ngrams.of, order=order, shards=num_shards)
        )
        table, metrics = materialize_with_metrics(
            texts.mapInArrow(count_ngrams, "shard long, hashes binary, counts binary")
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARDS_SCHEMA),
            "frequency-filter",
            filter_bytes=F.sum(length("words")),
            tokens=F.sum("tokens"),
            types=F.sum("types"),
        )
        log.info("language model in %d shards: %s", num_shards, metrics)
        return cls(
            table, order, num_shards, **{name: n or 0 for name, n in metrics.items()}
        )

    def scored(
        self,
        docs: DataFrame,
        smoothing: Smoothing = DEFAULT_SMOOTHING,
        *,
        broadcast_bytes: int = 128 << 20,
    ) -> DataFrame:
        """Add a `score` column: the log10 probability of each text, including its end token.

        Null or empty text is scored as the end token alone. A model trained on an empty corpus
        treats every word as unknown and scores everything 0. An existing `score` column is replaced.
        """
        split = partial(Ngrams.of, order=self.order, shards=self.shards)
        score = partial(
            Ngrams.log_probabilities,
            tokens=self.tokens,
            types=self.types,
            smoothing=smoothing,
        )
        if self.filter_bytes > broadcast_bytes:
            return self._scored_at_shards(docs, split, score)
        whole_filter = docs.sparkSession.sparkContext.broadcast(self._gathered())
        score_udf = make_text_udf(
            partial(_score_locally, whole_filter, split, score), "double"
        )
        return docs.withColumn("score", score_udf(sanitized_text()))

    def _gathered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Collect all shards into one array on the driver, with each shard's offset and size."""
        words = np.empty(self.filter_bytes // 8, np.uint64)
        starts = np.zeros(self.shards, np.int64)
        sizes = np.zeros(self.shards, np.int64)
        offset = 0
        for shard, data in self.table.select("shard", "words").toLocalIterator():
            starts[shard], sizes[shard] = offset, len(data) // 8
            offset += sizes[shard]
            words[starts[shard] : offset] = np.frombuffer(data, np.uint64)
        return words, starts, sizes

    def _scored_at_shards(
        self, docs: DataFrame, split: NgramExtractor, score: Scorer
    ) -> DataFrame:
        text_batches = materialize_text_batches(docs)
        # A shard's filter row has a null `batch`, so it sorts before the probes for that shard.
        responses = (
            text_batches.mapInArrow(
                partial(_generate_probes, split), "shard long, batch long, words binary"
            )
            .unionByName(self.table.select("shard", "words"), allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", "batch")
            .mapInArrow(_lookup_probes, "batch long, shard long, levels binary")
        )
        schema = (
            docs.select(struct("*"), lit(None).cast("double"))
            .toDF("own", "score")
            .schema
        )
        scored = (
            text_batches.groupBy("batch")
            .cogroup(responses.groupBy("batch"))
            .applyInArrow(
                lambda left, right: _score_from_responses(split, score, left, right),
                schema,
            )
        )
        record = col("own").withField("score", col("score"))
        return scored.select(record.alias("own")).select("own.*")


def _group_keys_by_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids in the sorted `keys`, and the offsets of each shard's keys."""
    shards = (keys >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return shards[starts], np.append(starts, len(keys))


def _reconstruct_keys(shard: int, hashes: np.ndarray) -> np.ndarray:
    """Rebuild 64-bit keys. Only the low 32 bits are shuffled, as the shard id gives the high 32."""
    return hashes.astype(np.uint64) | int(shard) << 32


def _count_ngrams(
    split: NgramExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ngrams in map(split, slices(batch["text"])):
            keys, counts = np.unique(ngrams.keys[ngrams.whole], return_counts=True)
            shards, offsets = _group_keys_by_shard(keys)
            hashes, counts = (
                to_binary_array(values.astype(np.uint32), offsets)
                for values in (keys, counts)
            )
            yield pa.record_batch({"shard": shards, "hashes": hashes, "counts": counts})


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = np.empty(0, np.uint32)
    counts = np.empty(0)
    for batch in batches:
        batch_hashes, batch_counts = (
            get_bytes_and_offsets(batch[name])[0].view(np.uint32)
            for name in ("hashes", "counts")
        )
        hashes, inverse = factorize(np.concatenate([hashes, batch_hashes]))
        counts = np.bincount(inverse, np.concatenate([counts, batch_counts]))
    shard = batch["shard"][0].as_py()
    is_unigram = hashes & 1 == 1
    words = build_filter(_reconstruct_keys(shard, hashes), counts)
    totals = {
        "tokens": [int(counts[is_unigram].sum())],
        "types": [int(is_unigram.sum())],
    }
    yield pa.record_batch({"shard": [shard], "words": [words.tobytes()], **totals})


def _score_locally(
    whole_filter: Broadcast, split: NgramExtractor, score: Scorer, texts: pa.Array
) -> pa.Array:
    words, starts, sizes = whole_filter.value

    def lookup_levels(keys: np.ndarray) -> np.ndarray:
        shards = (keys >> 32).view(np.int64)
        return probe_levels(words, starts[shards], sizes[shards], keys)

    return pa.array(score(split(texts), lookup_levels))


def _generate_probes(
    split: NgramExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_id, content in zip(
            batch["batch"].to_numpy(), batch["content"], strict=True
        ):
            _, texts = opened(content)
            ngrams = split(texts)
            keys = sorted_distinct(ngrams.keys[ngrams.whole])
            shards, offsets = _group_keys_by_shard(keys)
            batch_ids = np.full(len(shards), batch_id)
            hashes = to_binary_array(keys.astype(np.uint32), offsets)
            yield pa.record_batch(
                {"shard": shards, "batch": batch_ids, "words": hashes}
            )


def _lookup_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up probes in the preceding filter shard, streaming them so they need not fit in memory."""
    loaded_shard, words = None, np.empty(0, np.uint64)
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for shard in sorted_distinct(shards):
            rows = batch[
                np.searchsorted(shards, shard) : np.searchsorted(shards, shard, "right")
            ]
            if rows["batch"].null_count:
                loaded_shard = shard
                words = np.frombuffer(rows["words"][0].as_py(), np.uint64)
                rows = rows[1:]
            data, offsets = get_bytes_and_offsets(rows["words"])
            keys = _reconstruct_keys(shard, data.view(np.uint32))
            sizes = np.full(len(keys), len(words) if loaded_shard == shard else 0)
            levels = to_binary_array(
                probe_levels(words, np.zeros_like(sizes), sizes, keys), offsets // 4
            )
            yield pa.record_batch(
                {"batch": rows["batch"], "shard": rows["shard"], "levels": levels}
            )


def _score_from_responses(
    split: NgramExtractor, score: Scorer, text_batch: pa.Table, responses: pa.Table
) -> pa.Table:
    """Score a batch of texts from the shard responses, whose levels are in sorted key order."""
    levels_in_key_order, _ = get_bytes_and_offsets(
        responses.sort_by("shard")["levels"].combine_chunks()
    )

    def lookup_levels(keys: np.ndarray) -> np.ndarray:
        levels = np.empty_like(levels_in_key_order)
        levels[np.argsort(keys)] = levels_in_key_order
        return levels

    rows, texts = opened(text_batch["content"][0])
    return pa.table({"own": rows, "score": score(split(texts), lookup_levels)})
