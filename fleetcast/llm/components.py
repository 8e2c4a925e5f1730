"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.session import shared_dir


def _smallest(links: DataFrame) -> DataFrame:
    """``low``: the smallest of each node ``u`` and its neighbours ``v``.  Sums up before the shuffle."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node that has a link.

    ``links`` has two columns of one sortable type; nulls and links of a node with itself are ignored.  Star
    contraction: every node hands its larger neighbours, then its smaller ones, to the smallest node it knows, until
    nothing changes.  The links of a node are joined with its minimum, never gathered, so a node with very many links
    can be split.  Each round is written to the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    now, mark = pairs.checkpoint(), None
    while True:
        same = now.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if same == mark:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct()
            )
        mark = same
        both = now.union(now.select("v", "u"))
        larger = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = larger.where("u > v").distinct()
        own = larger.join(_smallest(larger), "u")
        smaller = own.select(F.col("v").alias("u"), F.col("low").alias("v")).union(own.select("u", "low"))
        now = smaller.where("u > v").distinct().checkpoint()
