"""PII detection and masking, using a span classifier trained with weak supervision."""

from __future__ import annotations

import logging
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, length, when

from vigia.llm.batches import to_python_list, make_text_udf
from vigia.llm.span_candidates import KINDS, Candidate, find_candidates
from vigia.llm.span_labelers import LABELERS, plain_words
from vigia.llm.tables import sample_by_hash, sanitized_text
from vigia.llm.weak_supervision import (
    NUM_HASH_BUCKETS,
    VoteClassifier,
    estimate_reliabilities,
)
from vigia.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES_PER_SPAN = 8
_EXAMPLES_SCHEMA = "array<struct<votes: array<int>, features: array<int>>>"
_EXAMPLE_ARROW_TYPE = pa.struct(
    {"votes": pa.list_(pa.int32()), "features": pa.list_(pa.int32())}
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)


def train_span_classifier(
    docs: DataFrame, *, max_examples: int = 50_000
) -> VoteClassifier:
    """Train a span classifier on the unlabelled texts in `docs`.

    Labeler reliabilities are estimated from the votes on every candidate in the corpus, which form
    at most 3**10 distinct patterns. If there are no candidates, all labelers are weighted equally.
    The classifier is fitted on at most `max_examples` distinct candidates.
    """
    examples = materialize(
        docs.select(
            inline(make_text_udf(_examples, _EXAMPLES_SCHEMA)(sanitized_text()))
        )
        .groupBy("votes", "features")
        .count(),
        "span-examples",
    )
    vote_patterns = sorted(examples.groupBy("votes").sum("count").collect())
    reliabilities = estimate_reliabilities(
        _to_matrix([votes for votes, _ in vote_patterns], len(LABELERS)),
        np.array([count for _, count in vote_patterns], float),
    )
    for labeler, reliability in zip(LABELERS, reliabilities, strict=True):
        log.info("labeler %s: reliability %.3f", labeler.__name__, reliability)
    sample = sorted(sample_by_hash(examples.drop("count"), max_examples).collect())
    return VoteClassifier.fit(
        _to_matrix([row.votes for row in sample], len(LABELERS)),
        _to_matrix([row.features for row in sample], _FEATURES_PER_SPAN),
        reliabilities,
    )


def with_pii_spans(docs: DataFrame, classifier: VoteClassifier) -> DataFrame:
    """Add or replace the `spans` column, an array of `kind`, `start`, `end` and `base` structs.

    Offsets are in code points and `end` is exclusive. Spans are sorted by `KINDS`, then by start.
    Base spans are always included; spans accepted by the classifier are included unless they are
    nested in another span. The full text is searched, and a null or empty text has no spans.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_per_text = _detect_pii_spans(classifier, texts)
        return pa.array(
            [[span[:4] for span in spans] for spans in spans_per_text],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return docs.withColumn(
        "spans", make_text_udf(detect_spans, _SPANS_SCHEMA)(sanitized_text())
    )


def mask_pii(docs: DataFrame, classifier: VoteClassifier) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, and a null text stays null. If an `n_chars`
    column exists, it is adjusted by the change in text length.
    """
    masked_text = make_text_udf(partial(_masked_texts, classifier), "string")(
        sanitized_text()
    )
    updates = {"text": when(col("text").isNotNull(), masked_text)}
    if "n_chars" in docs.columns:
        updates["n_chars"] = col("n_chars") + (
            length(masked_text) - length(sanitized_text())
        )
    return docs.withColumns(updates)


def _to_matrix(rows: list[list[int]], num_columns: int) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, num_columns)


def _votes(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def _features(span: Candidate) -> list[int]:
    """Hash a span's shape, length, first and last words and context, so that no PII is stored."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "0", span.text))[:12]
    words, before, after = map(plain_words, (span.text, span.before, span.after))
    length_bucket = len(span.text).bit_length()
    features = (
        "",
        shape,
        length_bucket,
        words[:1],
        words[-1:],
        before[-1:],
        before[-2:],
        after[:1],
    )
    return [
        zlib.crc32(f"{span.kind} {index} {feature}".encode()) % NUM_HASH_BUCKETS
        for index, feature in enumerate(features)
    ]


def _examples(texts: pa.Array) -> pa.Array:
    rows = [
        [(_votes(span), _features(span)) for span in candidates]
        for candidates in find_candidates(texts)
    ]
    return pa.array(rows, pa.list_(_EXAMPLE_ARROW_TYPE))


def _detect_pii_spans(
    classifier: VoteClassifier, texts: pa.Array
) -> Iterator[list[Candidate]]:
    for candidates in find_candidates(texts):
        scored_spans = [(2.0, span) for span in candidates if span.base]
        if uncertain_spans := [span for span in candidates if not span.base]:
            probabilities = classifier.probabilities(
                np.array(list(map(_votes, uncertain_spans))),
                np.array(list(map(_features, uncertain_spans))),
            )
            scored_spans += [
                pair
                for pair in zip(probabilities, uncertain_spans, strict=True)
                if pair[0] > 0.5
            ]
        spans, max_end = [], 0
        for _, span in sorted(
            scored_spans, key=lambda pair: (pair[1].start, -pair[1].end, -pair[0])
        ):
            if span.base or span.end > max_end:
                spans.append(span)
                max_end = max(max_end, span.end)
        yield sorted(
            spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
        )


def _masked_texts(classifier: VoteClassifier, texts: pa.Array) -> pa.Array:
    masked_texts = []
    for text, spans in zip(
        to_python_list(texts), _detect_pii_spans(classifier, texts), strict=True
    ):
        parts, max_end = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= max_end:
                parts += [text[max_end : span.start], f"[{span.kind.upper()}]"]
            max_end = max(max_end, span.end)
        masked_texts.append("".join(parts) + text[max_end:])
    return pa.array(masked_texts, pa.string())
