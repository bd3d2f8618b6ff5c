"""Time-ordered paths and cycles in the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    posexplode,
    stack,
    struct,
)

from vigia.functions.dates import HOUR, from_micros, micros, period_index
from vigia.networks.payments import PAYEE, PAYER, filter_applied_payments
from vigia.operators.joins import lookup_join, repeated_join
from vigia.operators.ordered import as_of_join
from vigia.sources.scratch import materialize

_CYCLE_COLUMNS = ["account_a", "account_b", "account_c"]


def trace_blocked_funds(
    payments: DataFrame, accounts: DataFrame, most_hops: int = 5
) -> DataFrame:
    """Find unblocked accounts reachable from blocked ones, with minimum hops and earliest arrival.

    Payments along a path must have strictly increasing timestamps. An earlier arrival never rules
    out a later hop, so only each account's earliest arrival is kept and paths are not enumerated.
    """
    edges = filter_applied_payments(payments).select(PAYER, PAYEE, "fecha")
    blocked_accounts = (
        accounts.filter(col("estatus") == "Bloqueada").select("num_cuenta").distinct()
    )
    initial_state = {"hops": lit(0), "first_reached": lit(None).cast("timestamp_ntz")}
    reached = materialize(blocked_accounts.withColumns(initial_state), "reached")
    with repeated_join(edges, PAYER) as join_edges:
        for hop in range(1, most_hops + 1):
            next_hop = (
                join_edges(reached.withColumnRenamed("num_cuenta", PAYER))
                .filter((col("hops") == 0) | (col("fecha") > col("first_reached")))
                .select(PAYEE, lit(hop), "fecha")
            )
            reached = materialize(
                reached.union(next_hop)
                .groupBy("num_cuenta")
                .agg(
                    F.min("hops").alias("hops"),
                    F.min("first_reached").alias("first_reached"),
                ),
                "reached",
            )
    return reached.filter(col("hops") > 0)


def find_round_trips(payments: DataFrame, max_duration: int = 72 * HOUR) -> DataFrame:
    """Find time-ordered cycles a -> b -> c -> a completed within `max_duration` microseconds.

    Candidate cycles are found first, ignoring payment order. Each possible first payment is then
    as-of joined to the earliest subsequent second and third payments. If those do not complete
    the cycle in time, no later ones can.
    """
    edges = materialize(
        filter_applied_payments(payments)
        .select(PAYER, PAYEE, micros("fecha").alias("at"))
        .distinct(),
        "moves",
    ).withColumn("period", period_index(col("at"), max_duration))
    cycles = materialize(_find_cycles(edges), "cycles")
    cycle_edges = cycles.select("account_a", "account_b").distinct().toDF(PAYER, PAYEE)
    legs = materialize(
        lookup_join(edges, cycle_edges, [PAYER, PAYEE], "left_semi"), "legs"
    )

    def with_next_leg(trips: DataFrame, payer_col: str, payee_col: str) -> DataFrame:
        extended_trips = as_of_join(
            materialize(trips, "trips"),
            legs.withColumnsRenamed({PAYER: payer_col, PAYEE: payee_col}),
            [payer_col, payee_col],
            at=-(col("at") + 1),
            event_at=-col("at"),
            value=col("at"),
            name="next",
        )
        valid_trips = extended_trips.filter(col("next") - col("start") <= max_duration)
        return valid_trips.select(*_CYCLE_COLUMNS, "start", col("next").alias("at"))

    first_legs = legs.withColumnsRenamed({PAYER: "account_a", PAYEE: "account_b"})
    trips = lookup_join(
        first_legs, cycles, ["period", "account_a", "account_b"], "inner"
    )
    trips = with_next_leg(
        trips.withColumn("start", col("at")), "account_b", "account_c"
    )
    trips = with_next_leg(trips, "account_c", "account_a")
    return trips.groupBy(*_CYCLE_COLUMNS).agg(
        count("*").alias("starts"),
        from_micros(F.min("start")).alias("first_start"),
        from_micros(F.max("start")).alias("last_start"),
    )


def _find_cycles(payments: DataFrame) -> DataFrame:
    """Return all rotations of the three-account cycles within each period and the next.

    Each cycle is built from its lowest-degree account, which avoids the skew of joining a hub's
    payers to its payees (Suri and Vassilvitskii, "Counting triangles and the curse of the last
    reducer").
    """
    both_periods = explode(array(col("period"), col("period") - 1)).alias("period")
    edges = materialize(payments.select(both_periods, PAYER, PAYEE).distinct(), "arcs")
    # An account needs both incoming and outgoing edges to be part of a cycle.
    degrees = materialize(
        edges.select("period", posexplode(array(PAYER, PAYEE)).alias("side", "account"))
        .groupBy("period", "account")
        .agg(
            count("*").alias("degree"), (F.min("side") < F.max("side")).alias("two_way")
        )
        .filter("two_way")
        .select("period", "account", struct("degree", "account").alias("rank")),
        "degrees",
    )
    ranked_edges = edges
    for endpoint_col, rank_col in ((PAYER, "payer_rank"), (PAYEE, "payee_rank")):
        ranks = degrees.toDF("period", endpoint_col, rank_col)
        ranked_edges = lookup_join(
            ranked_edges, ranks, ["period", endpoint_col], "inner", keys_like=edges
        )
    is_ascending = (col("payer_rank") < col("payee_rank")).alias("upward")
    ranked_edges = materialize(
        ranked_edges.select("period", PAYER, PAYEE, is_ascending), "arcs"
    )

    a, b, c = _CYCLE_COLUMNS
    edges_ab = ranked_edges.filter("not upward").drop("upward").toDF("period", a, b)
    edges_bc = ranked_edges.filter("upward").drop("upward").toDF("period", b, c)
    edges_ca = ranked_edges.drop("upward").toDF("period", c, a)
    paths = edges_ab.join(edges_bc, ["period", b]).filter(col(a) != col(c))
    rotations = stack(lit(3), a, b, c, b, c, a, c, a, b).alias(*_CYCLE_COLUMNS)
    return lookup_join(paths, edges_ca, ["period", c, a], "left_semi").select(
        "period", rotations
    )
