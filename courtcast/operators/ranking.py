"""Ranks and quantiles of large groups without gathering a group in one task.

A group is cut into parts that follow its order, such as dates or bins of a value. Parts are counted
first; the counts of earlier parts then shift the numbers given inside each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, part: Column, order: list, name: str = "rank") -> DataFrame:
    """Row numbers within ``group`` by ``part``, then ``order``. There must be few distinct parts, none of them null."""
    parts = df.withColumn("_part", part)
    counts = parts.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_group", "_of", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    rows = parts.join(F.broadcast(counts), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    rank = (F.col("_before") + F.row_number().over(inside)).cast("int")
    return rows.withColumn(name, rank).drop("_part", "_of", "_group", "_before")


def probability_quantiles(df: DataFrame, p: str, qs: list[float], by: list[str], bins: int = 1000) -> DataFrame:
    """Exact interpolated quantiles of a probability per group, as the array ``quantiles`` in the order of ``qs``."""
    values = df.filter(F.col(p).isNotNull()).groupBy(F.struct(F.lit(0), *by).alias("g"), F.col(p).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    values = values.withColumn("bin", F.floor(F.col("p") * bins))
    per_bin = values.groupBy("g", "bin").agg(F.sum("c").alias("n"))
    group = Window.partitionBy("g")
    before = F.sum("n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
    per_bin = per_bin.select("g", "bin", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(group).alias("total"))
    place = [F.struct(F.lit(i).alias("i"), ((F.col("total") - 1) * F.lit(float(q))).alias("at")) for i, q in enumerate(qs)]
    wanted = per_bin.select("g", "total").distinct().select("g", F.explode(F.array(*place)).alias("q")).select("g", "q.*")
    inside = Window.partitionBy("g", "bin").orderBy("p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = values.join(F.broadcast(per_bin), ["g", "bin"]).select("g", "p", "c", (F.col("before") + F.sum("c").over(inside)).alias("upto"))
    holds = lambda rank: F.max(F.when((F.col("upto") - F.col("c") <= rank) & (rank < F.col("upto")), F.col("p")))
    low, high = F.floor("at"), F.ceil("at")
    found = ranks.join(F.broadcast(wanted), "g").groupBy("g", "i", "at").agg(holds(low).alias("a"), holds(high).alias("b"))
    value = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise((high - F.col("at")) * F.col("a") + (F.col("at") - low) * F.col("b"))
    out = found.groupBy("g").agg(F.sort_array(F.collect_list(F.struct("i", value.alias("v")))).alias("q"))
    return out.select(*[F.col(f"g.{c}") for c in by], F.col("q.v").alias("quantiles"))
