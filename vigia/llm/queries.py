"""Queries that run each corpus operator on the tables in a directory and return a compact result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from vigia.llm.byte_bpe import ByteBpeTokenizer, read_ranks
from vigia.llm.language_model import BloomLanguageModel
from vigia.llm.near_duplicates import find_duplicate_groups
from vigia.llm.packing import pack_documents
from vigia.llm.personal_data import train_span_classifier, with_pii_spans
from vigia.llm.quality_ranking import PASS_THRESHOLD, train_classifier
from vigia.llm.quality_rules import learn_quality_rules, with_quality_checks
from vigia.llm.resemblance import SimilarityConfig
from vigia.llm.search import quantize_embeddings, top_k_inner_products
from vigia.llm.span_candidates import BASE_KINDS
from vigia.llm.tables import (
    LABEL_HOLDOUT_FOLD,
    TEXT_HOLDOUT_FOLD,
    in_fold,
    read_corpus_table,
    read_texts,
    read_training_labels,
    resolve_vocabulary_path,
    sanitized_text,
)
from vigia.llm.token_counts import read_word_pieces, with_token_counts
from vigia.llm.word_counts import WordCounts


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    ranks = read_ranks(
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    tokenizer = ByteBpeTokenizer(spark, ranks)
    ids = col("ids")
    return (
        read_texts(spark, sf_dir)
        .select("doc_id", tokenizer.encode(sanitized_text()).alias("ids"))
        .select(
            "doc_id",
            (length(ids) / 4).cast("long").alias("n_tokens"),
            sha2(ids, 256).alias("ids_sha256"),
            sha2(tokenizer.decode(ids), 256).alias("decoded_sha256"),
        )
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with at least 80% word-bigram Jaccard similarity, keeping the first of each."""
    return find_duplicate_groups(
        read_texts(spark, sf_dir), SimilarityConfig(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute text statistics for every document and apply the base checks and learned rules."""
    docs = read_texts(spark, sf_dir)
    rules = learn_quality_rules(docs, read_training_labels(spark, sf_dir))
    stats_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return with_quality_checks(docs, rules).select(
        "doc_id", *stats_columns, "base_failed", "kept", "reason"
    )


def sequence_boundaries(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the position of each segment."""
    tokenizer_file = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(read_texts(spark, sf_dir), tokenizer_file).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality from 0 to 1 using a ranker trained on labelled pairs."""
    labels = read_training_labels(spark, sf_dir)
    classifier, strengths = train_classifier(read_texts(spark, sf_dir), labels)
    score = classifier.score(col("strength"))
    return strengths.select(
        "doc_id",
        in_fold(LABEL_HOLDOUT_FOLD).alias("held_out"),
        score.alias("score"),
        (score >= PASS_THRESHOLD).cast("int").alias("predicted"),
    )


def word_piece_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's words, word pieces and unknown words."""
    vocabulary = read_word_pieces(
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return with_token_counts(read_texts(spark, sf_dir), vocabulary).drop("text")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    vectors = quantize_embeddings(read_corpus_table(spark, sf_dir, "embeddings"))
    return top_k_inner_products(vectors, vectors.filter(col("vec_id") % 100 == 0))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII spans in every document and count the base (high-confidence) matches by kind."""
    docs = read_texts(spark, sf_dir)
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_pii_spans(docs, train_span_classifier(docs)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a bigram model and a unigram baseline trained on an 80% split."""
    docs = read_texts(spark, sf_dir)
    train_docs = docs.filter(~in_fold(TEXT_HOLDOUT_FOLD))
    model = BloomLanguageModel.train(train_docs)
    baseline = WordCounts.of(train_docs)
    return baseline.scored(model.scored(docs)).select(
        "doc_id",
        in_fold(TEXT_HOLDOUT_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
