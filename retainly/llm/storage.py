"""Intermediate results in the folder that all machines share, and connected
components over links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_folder(df: DataFrame) -> str:
    """The folder named by ``spark.checkpoint.dir``."""
    folder = df.sparkSession.conf.get("spark.checkpoint.dir", None) or df.sparkSession.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return folder.rstrip("/")


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` as written to a fresh folder and read back: later steps neither
    compute it again nor depend on the executors that made it."""
    path = f"{shared_folder(df)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def link_components(links: DataFrame) -> DataFrame:
    """Connected components of the links (``src``, ``dst``): a row per linked
    ``node`` with its ``component``, the smallest node in it.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest node it knows. Trees
    flatten in a logarithmic number of rounds, each a few aggregations over
    the links. Rounds are written out, so lineage stays short.
    """
    edges = written(links.where("src != dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = written(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
