"""Data for the delayed-route map: node-link documents, degrees, adjacency and coordinates.

Input is the route-count table ``(src, dest, count)`` of delayed flights from
the chosen origins.  Map labels are airport codes with underscores turned into
spaces.  Per-origin collections (node and link lists, destination lists) hold
at most one entry per airport, so their size is bounded by the airport list,
never by the number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import decimal_text_to_double, link_weight, node_label, node_size


def labelled_links(route_counts: DataFrame, step: int = 20) -> DataFrame:
    """One link per route: ``origin`` (the src code), source and target labels and weight."""
    return route_counts.select(
        F.col("src").alias("origin"),
        node_label("src").alias("source_name"),
        node_label("dest").alias("target_name"),
        link_weight("count", step).alias("value"),
    )


def route_endpoints(route_counts: DataFrame) -> DataFrame:
    """Distinct labels at either end of the routes: ``name``."""
    labels = route_counts.select(F.explode(F.array(node_label("src"), node_label("dest"))).alias("name"))
    return labels.distinct()


def node_link_export(route_counts: DataFrame, step: int = 20) -> DataFrame:
    """One node-link document per origin: ``origin, nodes, links, document``.

    Nodes are the origin's distinct route labels sorted by byte order; links
    point at node positions (0-based) and carry ``count div step + 1``; links
    are sorted by source, target and value.  ``document`` is the compact JSON
    text ``{"nodes":[{"name":..}],"links":[{"source":..,"target":..,"value":..}]}``.
    """
    links = labelled_links(route_counts, step)
    names = (
        links.select("origin", F.explode(F.array("source_name", "target_name")).alias("name"))
        .distinct()
        .withColumn("pos", (F.row_number().over(Window.partitionBy("origin").orderBy("name")) - 1).cast("int"))
    )
    src_pos = names.select("origin", F.col("name").alias("source_name"), F.col("pos").alias("source"))
    dst_pos = names.select("origin", F.col("name").alias("target_name"), F.col("pos").alias("target"))
    indexed = links.join(src_pos, ["origin", "source_name"]).join(dst_pos, ["origin", "target_name"])
    link_lists = indexed.groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("source", "target", F.col("value").cast("bigint").alias("value")))).alias("links")
    )
    node_lists = names.groupBy("origin").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda n: F.struct(n["name"].alias("name"))
        ).alias("nodes")
    )
    doc = node_lists.join(link_lists, "origin")
    return doc.select(
        "origin",
        "nodes",
        "links",
        F.to_json(F.struct("nodes", "links")).alias("document"),
    )


def airport_degree(route_counts: DataFrame) -> DataFrame:
    """Links touching each label (as source plus as target) and its circle size."""
    links = labelled_links(route_counts)
    ends = links.select(F.explode(F.array("source_name", "target_name")).alias("airport"))
    degree = ends.groupBy("airport").agg(F.count(F.lit(1)).alias("degree"))
    return degree.select("airport", "degree", node_size("degree").alias("node_size"))


def adjacency_lists(route_counts: DataFrame) -> DataFrame:
    """Per source label: sorted distinct destination labels and the number of routes."""
    links = labelled_links(route_counts)
    return links.groupBy(F.col("source_name").alias("origin")).agg(
        F.array_sort(F.collect_set("target_name")).alias("destinations"),
        F.count(F.lit(1)).alias("routes"),
    )


def airport_coordinates(airports: DataFrame) -> DataFrame:
    """One usable coordinate pair per airport code: ``iata, longitude, latitude``.

    Coordinates published as text convert only when they are decimal numbers;
    rows where either fails are unusable.  A code listed several times keeps
    the pair with the smallest latitude, then longitude.
    """
    parsed = airports.select(
        "iata",
        decimal_text_to_double("latitude").alias("lat"),
        decimal_text_to_double("longitude").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    best = parsed.groupBy("iata").agg(F.min(F.struct("lat", "lon")).alias("_c"))
    return best.select("iata", F.col("_c.lon").alias("longitude"), F.col("_c.lat").alias("latitude"))


def locate_airports(names: DataFrame, airports: DataFrame) -> DataFrame:
    """Attach coordinates to each map name; names without a usable airport row get nulls.

    The coordinate table has one row per airport code; adaptive execution
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a sort-merge join otherwise.
    """
    coords = airport_coordinates(airports)
    joined = names.join(coords, names["name"] == coords["iata"], "left")
    return joined.select(names["name"], coords["longitude"], coords["latitude"])


def route_map_data(route_counts: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per map airport: coordinates, degree, circle size, destinations and draw order."""
    names = route_endpoints(route_counts)
    located = locate_airports(names, airports)
    degree = airport_degree(route_counts).withColumnRenamed("airport", "name")
    adjacency = adjacency_lists(route_counts).select(F.col("origin").alias("name"), "destinations")
    rows = located.join(degree, "name", "left").join(adjacency, "name", "left")
    order = Window.orderBy(F.col("degree").desc(), F.col("name").asc())
    return rows.select(
        "name",
        "longitude",
        "latitude",
        F.col("degree").cast("bigint").alias("degree"),
        "node_size",
        F.coalesce("destinations", F.array().cast("array<string>")).alias("destinations"),
        F.row_number().over(order).cast("int").alias("draw_order"),
    )
