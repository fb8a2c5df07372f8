"""Checking stored tables against rules that are given as data.

Rules on single columns are counted in one pass over a table.  A rule on a unique key
groups the table by the key alone, with partial counts before the shuffle, so a key
that repeats very often never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casavista.operators.joins import fits_broadcast


@dataclass(frozen=True)
class Rule:
    """One rule of a table.

    ``kind`` is ``required``, ``length`` (``bound`` characters at most), ``allowed`` (one of
    the texts in ``bound``), ``minimum`` (at least ``bound``), ``above`` (more than ``bound``) or
    ``unique``.  NULL breaks only ``required``; a key with a NULL never repeats another.
    """

    columns: tuple[str, ...]
    kind: str
    bound: object = None

    @property
    def label(self) -> str:
        """What the rule is called in reports; both kinds of lower bounds are minimums."""
        return "minimum" if self.kind == "above" else self.kind

    @property
    def name(self) -> str:
        return f"{','.join(self.columns)} {self.label}"

    def broken(self) -> Column:
        value = F.col(self.columns[0])
        if self.kind == "required":
            return value.isNull()
        fails = {"length": lambda: F.length(value) > self.bound, "allowed": lambda: ~value.isin(*self.bound),
                 "minimum": lambda: value < self.bound, "above": lambda: value <= self.bound}[self.kind]()
        return F.coalesce(fails, F.lit(False))


def _repeated_keys(rows: DataFrame, rule: Rule) -> DataFrame:
    """Whole keys that several rows have, with the number of rows."""
    whole = rows.select(*rule.columns).dropna()
    return whole.groupBy(*rule.columns).agg(F.count("*").alias("__rows")).where("__rows > 1")


def count_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: column_name, rule, row_count, violations.

    For a unique key the rows beyond the first of each key are counted.
    """
    single = [r for r in rules if r.kind != "unique"]
    counts = rows.agg(F.count("*").alias("row_count"),
                      *[F.count_if(r.broken()).alias(f"__{i}") for i, r in enumerate(single)])
    lines = F.array(*[F.struct(F.lit(",".join(r.columns)).alias("column_name"), F.lit(r.label).alias("rule"),
                               F.col(f"__{i}").alias("violations")) for i, r in enumerate(single)])
    result = counts.select("row_count", F.inline(lines)) if single else None
    for rule in rules:
        if rule.kind == "unique":
            beyond = _repeated_keys(rows, rule).agg(F.coalesce(F.sum(F.col("__rows") - 1), F.lit(0)).alias("violations"))
            total = rows.agg(F.count("*").alias("row_count")).withColumn("__one", F.lit(1))
            part = total.join(F.broadcast(beyond.withColumn("__one", F.lit(1))), "__one").select(
                "row_count", F.lit(",".join(rule.columns)).alias("column_name"), F.lit("unique").alias("rule"),
                "violations")
            result = part if result is None else result.unionByName(part)
    return result.select("column_name", "rule", "row_count", F.col("violations").cast("long").alias("violations"))


def set_aside(rows: DataFrame, rules: Sequence[Rule], folder: str) -> DataFrame:
    """Write the rows that break a rule to ``folder`` and return them with ``broken_rules``.

    Of the rows that share a unique key all but one are set aside.  Rows are numbered when they are
    written, so which one stays is settled once.
    """
    spark = rows.sparkSession
    single = F.array_compact(F.array(*[F.when(r.broken(), F.lit(r.name)) for r in rules if r.kind != "unique"])) \
        .cast("array<string>")
    suspects = rows.withColumn("__broken", single)
    unique = [r for r in rules if r.kind == "unique"]
    for i, rule in enumerate(unique):
        keys = _repeated_keys(rows, rule).select(*[F.col(c).alias(f"__key_{c}") for c in rule.columns],
                                                 F.lit(True).alias(f"__repeats_{i}"))
        on = [F.col(c) == F.col(f"__key_{c}") for c in rule.columns]
        suspects = suspects.join(F.broadcast(keys) if fits_broadcast(keys) else keys, on, "left") \
            .drop(*[f"__key_{c}" for c in rule.columns])
    flags = [F.coalesce(F.col(f"__repeats_{i}"), F.lit(False)) for i in range(len(unique))]
    wanted = F.size("__broken") > 0
    for flag in flags:
        wanted = wanted | flag
    suspects.where(wanted).withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{folder}/suspects")
    stored = spark.read.parquet(f"{folder}/suspects")
    for i, rule in enumerate(unique):
        first = stored.where(f"__repeats_{i}").groupBy(*rule.columns).agg(F.min("__row").alias("__row")) \
            .select("__row", F.lit(True).alias("__first"))
        beyond = F.col(f"__repeats_{i}") & F.col("__first").isNull()
        stored = stored.join(first, "__row", "left").withColumn("__broken", F.when(
            beyond, F.array_append("__broken", F.lit(rule.name))).otherwise(F.col("__broken"))).drop("__first")
    stored.where(F.size("__broken") > 0).select(*rows.columns, F.col("__broken").alias("broken_rules")) \
        .write.parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows")
