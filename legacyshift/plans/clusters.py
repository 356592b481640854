"""Clusters of base VINs linked through shared plates or shared owners.

A cluster may be one real vehicle recorded under several VINs, or one owner (or fleet) behind
several vehicles. The graph's nodes are base VINs; a plate or owner id held by several base VINs
links them all, expressed as a star around the smallest of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.functions.text import base_key, clean_text
from legacyshift.operators.graph import component_sizes, connected_components, star_edges
from legacyshift.operators.ranking import distinct_records
from legacyshift.plans.sources import FleetSources


def vehicle_link_clusters(s: FleetSources, vin_length: int = 17) -> DataFrame:
    recs = distinct_records(s.vehicle_src.select("isn", "vin", "reg_num", "personnel_id"), "isn")
    rows = (recs.select(base_key(clean_text("vin"), vin_length).alias("base_vin"),
                        clean_text("reg_num").alias("plate"), clean_text("personnel_id").alias("owner"))
            .filter(F.col("base_vin").isNotNull()))
    edges = star_edges(rows, "base_vin", F.concat(F.lit("plate:"), F.col("plate"))).unionByName(
        star_edges(rows, "base_vin", F.concat(F.lit("owner:"), F.col("owner"))))
    nodes = rows.select(F.col("base_vin").alias("node")).distinct()
    comps = component_sizes(connected_components(nodes, edges))
    return comps.select(F.col("node").alias("base_vin"), F.col("component").alias("cluster"),
                        F.col("size").cast("long"))
