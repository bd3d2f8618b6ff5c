"""Detect customers linked by shared contact details and merchants with overlapping customers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from vigia.functions.fraud import sum_counts
from vigia.functions.text import email_address, phone_number
from vigia.networks.payments import count_frauds_by
from vigia.operators.graphs import connected_components
from vigia.operators.joins import lookup_join
from vigia.operators.similarity import find_similar_sets
from vigia.sources.scratch import materialize


def find_contact_rings(
    personal_details: DataFrame, transactions: DataFrame, max_customers: int = 20
) -> DataFrame:
    """Find customers connected by shared phones or emails, with each ring's size and alert count.

    A contact value shared by more than `max_customers` customers is ignored as a placeholder.
    """
    contact_values = array(phone_number(col("telefono")), email_address(col("correo")))
    contacts = materialize(
        personal_details.select(
            col("id_cliente").alias("a"), explode(contact_values).alias("contact")
        )
        .dropna()
        .distinct(),
        "contacts",
    )
    # Linking each customer to the contact's lowest customer ID connects them all without
    # generating every pair.
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_customers))
    )
    edges = lookup_join(contacts, shared_contacts, "contact", "inner").select("a", "b")
    members = connected_components(edges).withColumnRenamed("node", "id_cliente")
    rings = (
        members.join(count_frauds_by(transactions, "id_cliente"), "id_cliente", "left")
        .groupBy("component")
        .agg(
            F.min("id_cliente").alias("ring_id"),
            count("*").alias("ring_size"),
            sum_counts("total_fraudes").alias("ring_frauds"),
        )
    )
    return lookup_join(members, rings, "component").drop("component")


def find_similar_merchants(
    transactions: DataFrame,
    min_similarity: Fraction = Fraction(2, 5),
    min_customers: int = 5,
) -> DataFrame:
    """Find merchant pairs whose customer sets have Jaccard similarity of at least `min_similarity`."""
    visits = transactions.select("comercio", "id_cliente").dropna()
    return find_similar_sets(visits, min_similarity, min_customers).toDF(
        "merchant_a", "merchant_b", "shared_customers", "similarity"
    )
