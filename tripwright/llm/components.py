"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """id and group (the smallest id that it is connected with) of every id in links (a, b).

    In each round an id takes the smallest group among its neighbours', then that
    group's own group, so that long chains shrink fast.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("group")), "groups")
    while True:
        near = both.join(groups, both["b"] == groups["id"]).groupBy("a").agg(F.min("group").alias("near"))
        nearer = groups.join(near, groups["id"] == near["a"]).select("id", F.least("group", "near").alias("group"), F.col("group").alias("was"))
        roots = groups.select(F.col("id").alias("root"), F.col("group").alias("of_root"))
        jumped = nearer.join(roots, nearer["group"] == roots["root"], "left")
        after = stored(jumped.select("id", F.least("group", "of_root").alias("group"), "was"), "groups")
        changed = after.filter(F.col("group") != F.col("was")).limit(1).count()
        groups = after.select("id", "group")
        if not changed:
            return groups
