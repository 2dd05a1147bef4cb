"""Allow and block rules for web addresses, as a sort-merge range join.

A host written from its last label to its first turns "this host and all its subdomains" into
one interval of sorted keys. Rules and addresses are cut at common key boundaries, sorted
together and swept once. The sweep keeps a stack of the rules whose interval is open; intervals
of host rules nest, so the innermost rule that fits an address is found from the top of the
stack. Neither side is broadcast. Boundaries come from a sample of the keys, and a host
that spans several boundaries is dealt over all their slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value

ship_by_value(__name__)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Slots for each shuffle partition, and sampled keys for each slot.
SLOTS, SAMPLES = 4, 16
LAST = chr(0x10FFFF)


def host_of(url: Column) -> Column:
    """Text between the first "://" and the next "/", "?", "#" or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


class OpenRules:
    """The stack of rules whose host covers the current key, with the paths of each host."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move_to(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move_to(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        paths = self.stack[-1][1]
        paths[path] = min(paths.get(path, (rule, verdict)), (rule, verdict), key=lambda r: r[1] != "block")

    def find(self, path: str) -> tuple[str | None, str | None]:
        for _, paths in reversed(self.stack):
            if len(paths) <= len(path):
                fitting = [p for p in paths if path.startswith(p)]
                if fitting:
                    return paths[max(fitting, key=len)]
            else:
                for n in range(len(path), -1, -1):
                    if path[:n] in paths:
                        return paths[path[:n]]
        return None, None


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    slot, rules = None, OpenRules()
    for b in batches:
        out = []
        for row in zip(b["slot"], b["key"], b["is_url"], b["id"], b["host"], b["path"], b["rule"], b["verdict"]):
            if row[0] != slot:
                slot, rules = row[0], OpenRules()
            if row[2]:
                rules.move_to(row[1])
                out.append((row[3], row[4], row[5], *rules.find(row[5])))
            else:
                rules.add(row[1], row[5], row[6], row[7])
        yield pd.DataFrame(out, columns=["id", "host", "path", "rule", "verdict"], dtype=object)


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Verdict for each address of ``urls`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains if the address's path starts with the rule's. Of the
    rules that fit, the one with the longest host wins, then the one with the longest path; if
    equal rules disagree, "block" wins. Returns page_id, host, path, rule (host and path of the
    winning rule, else null) and verdict (``otherwise`` if no rule fits), one row per input row.
    Null addresses and those without "://" have an empty host and path. Rules with a null part
    are ignored.
    """
    spark = urls.sparkSession
    url = urls.select(F.col("page_id").cast("string").alias("id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    url = url.withColumn("key", _key(F.col("host")))
    slots = SLOTS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = url.select("key").orderBy(F.xxhash64("id", "host", "path")).limit(SAMPLES * slots).collect()
    cuts = np.array(sorted(r.key for r in sample)[SAMPLES - 1 :: SAMPLES], dtype=object)

    @F.pandas_udf("int")
    def first_slot(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(object), "left"))

    @F.pandas_udf("int")
    def last_slot(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(object), "right"))

    low, high = first_slot("key"), last_slot("key")
    url = url.select("*", low.alias("low"), high.alias("high"))
    any_slot = F.col("low") + F.pmod(F.xxhash64("id", "host", "path", F.monotonically_increasing_id()), F.col("high") - F.col("low") + 1).cast("int")
    text = F.lit(None).cast("string")
    left = url.select(any_slot.alias("slot"), "key", F.lit(True).alias("is_url"), "id", "host", "path", text.alias("rule"), text.alias("verdict"))
    rule = rules.select("host", "path", "verdict").dropna().distinct().withColumn("key", _key(F.translate("host", UPPER, LOWER)))
    rule = rule.select("*", first_slot("key").alias("low"), last_slot(F.concat("key", F.lit(LAST))).alias("high"))
    right = rule.select(
        F.explode(F.sequence("low", "high")).alias("slot"), "key", F.lit(False).alias("is_url"), text.alias("id"), "host", "path",
        F.concat("host", "path").alias("rule"), "verdict",
    )
    swept = left.union(right).repartition("slot").sortWithinPartitions("slot", "key", "is_url")
    swept = swept.mapInPandas(_sweep, "id string, host string, path string, rule string, verdict string")
    page_id = F.col("id").cast(urls.schema["page_id"].dataType).alias("page_id")
    return swept.select(page_id, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
