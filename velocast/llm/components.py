"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.session import run_folder
from velocast.sources.stored import store


def components(links: DataFrame) -> DataFrame:
    """The smallest id that can be reached from each id of ``links`` (a, b).

    Returns id and component_id, one row per id that has a link to another.
    Every round first points the larger neighbours of an id at its smallest
    neighbour, and then its smaller ones, until all ids of a component point at
    its smallest. Distances shrink by half or more, so a few rounds are enough,
    and no id's neighbours are ever gathered in one place.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = store(edges, f"{folder}/0")
    before, turn = None, 0
    while True:
        sign = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        before, turn = sign, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = store(larger, f"{folder}/{turn}-larger")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("edge")).select("edge.*").where("a != b").distinct()
        edges = store(smaller, f"{folder}/{turn}")
