"""Ingestion of staged transaction files and reconciliation against the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from vigia.operators.inference import type_evidence
from vigia.operators.joins import equi_join, lookup_join
from vigia.plans.enrichment import with_day
from vigia.quality.validation import ValidationResult
from vigia.session import run_concurrently
from vigia.sources.csv_dialect import is_well_formed, with_fields
from vigia.sources.csv_records import (
    FIELD_NAMES,
    HEADER_LINE_NUMBER,
    accepted,
    parse_fields,
    quarantined,
    extract_records,
)
from vigia.sources.scratch import materialize
from vigia.sources.stored import overwrite_table

OUTCOMES = ("malformed", "without_id", "unknown_id", "matching", "differing")


def ingest(lines: DataFrame, path: str) -> ValidationResult:
    """Write staged records to the typed `accepted` table and malformed ones to `quarantine`."""
    records = extract_records(lines)
    outputs = {"accepted": accepted(records), "quarantine": quarantined(records)}

    def write_output(name: str) -> DataFrame:
        return overwrite_table(outputs[name], f"{path}/{name}")

    return ValidationResult(
        *run_concurrently(lines.sparkSession, write_output, outputs, len(outputs))
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer each field's type from the well-formed records, with match counts per type."""
    return type_evidence(
        extract_records(lines).filter(is_well_formed()).select(*FIELD_NAMES)
    )


def reconcile(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count each file's records by outcome, assigning the first of `OUTCOMES` that applies.

    A record matches if a source row with the same id has the same amount and calendar day.
    """
    match_columns = ["id_transaccion", "monto", "fecha_dia"]
    parse_outcome = (
        when(col("num_linea") == HEADER_LINE_NUMBER, "header")
        .when(~is_well_formed(), "malformed")
        .when(col("id_transaccion").isNull(), "without_id")
    )
    staged = materialize(
        with_day(with_fields(lines, "linea", FIELD_NAMES).withColumns(parse_fields()))
        .groupBy("archivo", parse_outcome.alias("outcome"), *match_columns)
        .agg(count("*").alias("lines")),
        "staged-records",
    )
    # The source table is much larger than the files, so filter it to the staged ids first.
    staged_ids = staged.select("id_transaccion").distinct()
    source_rows = with_day(transactions).select(*match_columns)
    filtered_source = materialize(
        lookup_join(source_rows, staged_ids, "id_transaccion", "left_semi").distinct(),
        "source-rows",
    )
    id_lookup = filtered_source.select(
        "id_transaccion", lit("differing").alias("if_known")
    ).distinct()
    match_lookup = filtered_source.withColumn("if_same", lit("matching"))
    outcome = coalesce("outcome", "if_same", "if_known", lit("unknown_id"))
    joined = equi_join(
        lookup_join(staged, id_lookup, "id_transaccion"),
        match_lookup,
        match_columns,
        "left",
        match_nulls=True,
    )
    count_aggs = (
        F.sum(when(outcome == name, col("lines")).otherwise(0)).alias(name)
        for name in OUTCOMES
    )
    return (
        joined.groupBy("archivo")
        .agg(*count_aggs)
        .select("archivo", sum(map(col, OUTCOMES)).alias("records"), *OUTCOMES)
    )
