"""Fuzzy matching to detect customers listed under more than one ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from vigia.functions.text import normalize_name
from vigia.operators.joins import lookup_join
from vigia.operators.similarity import find_similar_texts
from vigia.sources.scratch import materialize


def find_probable_duplicates(customers: DataFrame) -> DataFrame:
    """Return pairs of customer IDs with the same birth date and names within edit distance two.

    Case, accents and spacing are ignored. Placeholder birth dates are treated like any other date.
    """
    normalized_name = normalize_name(
        "nombre", "apellido_paterno", "apellido_materno"
    ).alias("name")
    customer_names = materialize(
        customers.dropna(subset=["id_cliente", "fecha_nacimiento"])
        .select(col("fecha_nacimiento").alias("block"), normalized_name, "id_cliente")
        .distinct(),
        "people",
    ).filter(col("name") != "")
    name_pairs = materialize(
        find_similar_texts(customer_names.drop("id_cliente")), "similar-names"
    )
    left_matches = lookup_join(
        customer_names.toDF("block", "a", "one"), name_pairs, ["block", "a"], "inner"
    )
    return (
        lookup_join(
            left_matches,
            customer_names.toDF("block", "b", "other"),
            ["block", "b"],
            "inner",
        )
        .filter(col("one") != col("other"))
        .groupBy(
            least("one", "other").alias("id_a"), greatest("one", "other").alias("id_b")
        )
        .agg(F.min("edits").alias("edits"))
    )
