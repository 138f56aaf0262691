"""Clients that need a look: those registered twice, and those whose turnover moved to a
new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.normalize import nfc_lower
from ledgermart.session import ship_package


def same_client_candidates(clients: DataFrame, most: int = 2) -> DataFrame:
    """id1, id2 and distance of clients that may be the same one: registered on the same day,
    with names at most `most` inserted, deleted or replaced characters apart.

    Names are compared in Unicode NFC, without case and with single blanks. Of most + 1 parts
    of a name, so many edits leave one whole. So only names that share a part, at nearly the
    same place, are compared, however many clients one day has."""
    ship_package(clients.sparkSession)
    name = F.trim(F.regexp_replace(nfc_lower("ClientName"), r"(?U)\s+", " "))
    rows = (clients.where("ClientId is not null and ClientName is not null and RegisterDate is not null")
            .select("ClientId", "RegisterDate", name.alias("name")).distinct()
            .withColumn("size", F.length("name")))
    parts = most + 1

    def start(size: Column, part: Column) -> Column:
        return F.floor(size * part / parts).cast("int")

    part = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("part")
    kept = rows.select("*", part).select(
        F.col("ClientId").alias("b"), F.col("name").alias("b_name"), "RegisterDate", "size", "part",
        F.col("name").substr(start(F.col("size"), F.col("part")) + 1, start(F.col("size"), F.col("part") + 1)
                             - start(F.col("size"), F.col("part"))).alias("piece"))
    # a name of this length looks for pieces of names as long or shorter, moved a little
    other = F.explode(F.sequence(F.greatest(F.col("size") - most, F.lit(0)), F.col("size"))).alias("other")
    asked = rows.select("*", part).select("*", other).select(
        F.col("ClientId").alias("a"), F.col("name").alias("a_name"), "RegisterDate", F.col("other").alias("size"), "part",
        F.explode(F.array_distinct(F.transform(
            F.sequence(F.lit(-most), F.lit(most)),
            lambda move: F.when(start(F.col("other"), F.col("part")) + move >= 0, F.col("name").substr(
                start(F.col("other"), F.col("part")) + move + 1,
                start(F.col("other"), F.col("part") + 1) - start(F.col("other"), F.col("part"))))))).alias("piece"))
    distance = F.levenshtein("a_name", "b_name", most)
    return (asked.join(kept, ["RegisterDate", "size", "part", "piece"]).where(F.col("a") != F.col("b"))
            .withColumn("distance", distance).where("distance >= 0")
            .groupBy(F.least("a", "b").alias("id1"), F.greatest("a", "b").alias("id2"))
            .agg(F.min("distance").alias("distance")))


def best_split(x: np.ndarray, penalty: float) -> list[int]:
    """Where each run of the best split of x begins: least squared deviations from the runs'
    means plus `penalty` a run. The best split of the first n values ends with some last run,
    after the best split of what is before it."""
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    best, last = np.zeros(len(x) + 1), np.zeros(len(x) + 1, dtype=int)
    for n in range(1, len(x) + 1):
        begin = np.arange(n)
        deviations = squares[n] - squares[:n] - (sums[n] - sums[:n]) ** 2 / (n - begin)
        cost = best[:n] + np.maximum(deviations, 0) + penalty
        last[n] = cost.argmin()
        best[n] = cost[last[n]]
    begins, n = [], len(x)
    while n:
        n = int(last[n])
        begins.append(n)
    return begins[::-1]


def turnover_change_points(totals: DataFrame, penalty: float = 8.0) -> DataFrame:
    """ClientId, first_week, last_week, weeks and level (mean weekly turnover) of each run of
    weeks in which a client's turnover kept its level. `totals` has ClientId, CutoffDt and
    TotalAmt; weeks without turnover rows take no part.

    Levels are told apart on a logarithmic scale. A higher penalty gives fewer runs. A
    client's weeks, a few hundred over years, travel as one row."""
    ship_package(totals.sparkSession)
    weekly = (totals.groupBy("ClientId", F.trunc("CutoffDt", "week").alias("week"))
              .agg(F.sum("TotalAmt").cast("double").alias("total"))
              .groupBy("ClientId").agg(F.array_sort(F.collect_list(F.struct("week", "total"))).alias("weeks")))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for client, weeks in zip(batch["ClientId"], batch["weeks"]):
                total = np.array([w["total"] for w in weeks], dtype=float)
                begins = best_split(np.log1p(np.maximum(total, 0)), penalty)
                rows += [(client, weeks[a]["week"], weeks[b - 1]["week"], b - a, total[a:b].mean())
                         for a, b in zip(begins, [*begins[1:], len(total)])]
            yield pd.DataFrame(rows, columns=["ClientId", "first_week", "last_week", "weeks", "level"])

    return weekly.mapInPandas(split, "ClientId long, first_week date, last_week date, weeks int, level double")
