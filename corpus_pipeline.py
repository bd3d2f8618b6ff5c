"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source data directory.
The two quality models train on the raw documents and labels in that directory rather than on
their stage's input, because earlier stages filter out the negative examples they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.llm.near_duplicates import without_near_duplicates
from vigia.llm.packing import pack_documents, assemble_sequences
from vigia.llm.personal_data import mask_pii, train_span_classifier
from vigia.llm.quality_ranking import train_classifier
from vigia.llm.quality_rules import learn_quality_rules, filter_by_rules
from vigia.llm.tables import (
    read_corpus_table,
    read_texts,
    read_training_labels,
    resolve_vocabulary_path,
)
from vigia.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a base check or a learned quality rule."""
    rules = learn_quality_rules(
        read_texts(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return filter_by_rules(docs, rules)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose score ranks within the raw corpus's low-quality fraction."""
    classifier, _ = train_classifier(
        read_texts(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return classifier.passing(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% Jaccard similarity on 5-word shingles)."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with a placeholder naming their type."""
    return mask_pii(docs, train_span_classifier(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, recording document boundaries."""
    return assemble_sequences(
        pack_documents(docs, resolve_vocabulary_path("byte_bpe_50k.json"))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
