"""Grid-based detection of geographic fraud hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, floor, lit, min_by

from vigia.functions.fraud import flagged
from vigia.functions.geo import has_valid_coordinates
from vigia.functions.money import sum_money
from vigia.operators.graphs import connected_components
from vigia.operators.joins import lookup_join
from vigia.sources.scratch import materialize


def find_hotspots(
    transactions: DataFrame, cells_per_degree: int = 20, min_alerts: int = 3
) -> DataFrame:
    """Return each grid cell with at least `min_alerts` alerts and the hotspot it belongs to.

    A hotspot is a connected component of cells that share a side or a corner. It is identified by
    its southernmost cell, with ties going to the westernmost.
    """
    # One more than the cells per row, so that opposite edges of the grid are never adjacent.
    stride = 360 * cells_per_degree + 2
    dense_cells = materialize(
        transactions.filter(flagged() & has_valid_coordinates())
        .groupBy(
            floor(col("latitud") * cells_per_degree).cast("int").alias("cell_y"),
            floor(col("longitud") * cells_per_degree).cast("int").alias("cell_x"),
        )
        .agg(count("*").alias("total_fraudes"), sum_money("monto").alias("monto_total"))
        .filter(col("total_fraudes") >= min_alerts)
        .withColumn("node", col("cell_y").cast("bigint") * stride + col("cell_x")),
        "dense-cells",
    )
    neighbor_offsets = lit([1, stride - 1, stride, stride + 1])
    edges = (
        dense_cells.select(
            col("node").alias("a"), explode(neighbor_offsets).alias("step")
        )
        .select("a", (col("a") + col("step")).alias("b"))
        .join(dense_cells.select(col("node").alias("b")), "b", "left_semi")
    )
    labeled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    hotspots = labeled_cells.groupBy("component").agg(
        min_by("cell_y", "node").alias("hotspot_y"),
        min_by("cell_x", "node").alias("hotspot_x"),
        count("*").alias("hotspot_cells"),
        F.sum("total_fraudes").alias("hotspot_frauds"),
    )
    return lookup_join(
        labeled_cells, materialize(hotspots, "hotspots"), "component"
    ).drop("node", "component")
