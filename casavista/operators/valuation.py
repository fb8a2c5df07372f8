"""What each home for sale should cost, judged by other homes.

The logarithm of a price is explained by one effect for each attribute of a home.  Listings
are dealt into folds by their id, and the effects for a fold are learned from the other folds, so a listing's own
price never enters its estimate.  Spark adds up how many listings share two categories and
their log prices; the equations left to solve have one row per category, whatever the number of listings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: Homes with more rooms than this share a category, which bounds the number of categories.
MOST_ROOMS = 10
#: Every category counts as if it had this many further listings at the average price.
PRIOR_LISTINGS = 1.0
#: Log prices are added up in whole millionths, so that sums don't depend on the order of rows.
UNIT = 1_000_000


def _attributes() -> dict[str, Column]:
    """What is known of a home, in categories; NULL is one of them."""
    rooms = {c: F.least(F.floor(c), F.lit(MOST_ROOMS)) for c in ("bedrooms", "bathrooms")}
    size = F.floor(2 * F.log2(F.when(F.col("sqft") > 0, F.col("sqft"))))
    known = {"year": F.year("date"), "region": F.col("region"), "property_type": F.col("property_type"),
             **rooms, "size": size}
    return {name: value.cast("string") for name, value in known.items()}


def _fold_sums(priced: DataFrame, names: list[str]) -> list:
    """Per pair of categories: in each fold, the listings that have both and the sum of their log prices."""
    cells = priced.groupBy("fold", *[F.col(f"home.{c}").alias(c) for c in names]) \
        .agg(F.count("*").alias("n"), F.sum("log_price").alias("total"))
    labels = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in names])
    pairs = cells.select("fold", "n", "total", labels.alias("labels")) \
        .select("*", F.explode("labels").alias("a")).select("fold", "n", "total", "a", F.explode("labels").alias("b"))
    per_fold = [F.sum(F.when(F.col("fold") == f, F.col(c)).otherwise(0)).alias(f"{c}_{f}")
                for c in ("n", "total") for f in range(FOLDS)]
    return pairs.groupBy("a", "b").agg(*per_fold).collect()


def _effects(sums: list) -> list[tuple[int, str, str | None, float]]:
    """The effect of every category on the log price, (fold, attribute, value, effect), for each fold that others inform.

    The mean log price is given as the effect of an attribute without a name.
    """
    found = sorted({tuple(r.a) for r in sums}, key=str)
    place = {label: i for i, label in enumerate(found)}
    counts = np.zeros((FOLDS, len(found), len(found)))
    totals = np.zeros((FOLDS, len(found)))
    for r in sums:
        a, b = place[tuple(r.a)], place[tuple(r.b)]
        counts[:, a, b] = [r[f"n_{f}"] for f in range(FOLDS)]
        if a == b:
            totals[:, a] = [r[f"total_{f}"] for f in range(FOLDS)]
    years = [i for i, (name, _) in enumerate(found) if name == "year"]
    rows = []
    for fold in range(FOLDS):
        others = [f for f in range(FOLDS) if f != fold]
        shared, total = counts[others].sum(axis=0), totals[others].sum(axis=0) / UNIT
        size = np.diag(shared)
        if not size.sum():
            continue
        mean = total[years].sum() / size[years].sum()
        effect = np.linalg.solve(shared + PRIOR_LISTINGS * np.eye(len(found)), total - mean * size)
        rows.append((fold, "", None, float(mean)))
        rows += [(fold, name, value, float(e)) for (name, value), e in zip(found, effect)]
    return rows


def value_listings(sales: DataFrame) -> DataFrame:
    """One row per listing: listing_id, price, estimated_price and deviation_pct, the price's distance from it.

    Listings without a price get an estimate too.  Prices of 0 teach nothing, but are compared.
    Rows with equal ids share a fold, so none of them informs another.  Where no other fold has a
    price, the estimate is the geometric mean of all other prices, or 1 if there are none.
    """
    home = _attributes()
    log_price = F.when(F.col("price") > 0, F.round(F.ln(F.col("price").cast("double")) * UNIT).cast("long"))
    rows = sales.select("listing_id", "price", F.struct(*[v.alias(c) for c, v in home.items()]).alias("home"),
                        F.pmod(F.xxhash64("listing_id"), F.lit(FOLDS)).cast("int").alias("fold"),
                        log_price.alias("log_price"))
    priced = rows.where("log_price is not null")
    sums = _fold_sums(priced, list(home))
    effects = _effects(sums)
    years = [r for r in sums if r.a == r.b and r.a.name == "year"]
    n_all, total_all = (sum(r[f"{c}_{f}"] for r in years for f in range(FOLDS)) for c in ("n", "total"))

    for name in ("", *home):
        # One row per fold and category: rooms and sizes are bounded, years and regions few.
        table = sales.sparkSession.createDataFrame([(f, v, e) for f, c, v, e in effects if c == name],
                                                   "effect_fold int, value string, effect double")
        value = F.col(f"home.{name}") if name else F.lit(None).cast("string")
        rows = rows.join(F.broadcast(table), (F.col("fold") == F.col("effect_fold")) & value.eqNullSafe(F.col("value")), "left") \
            .withColumnRenamed("effect", f"{name}_effect").drop("effect_fold", "value")
    own = F.coalesce("log_price", F.lit(0))
    elsewhere = F.try_divide(F.lit(total_all) - own,
                             F.lit(UNIT) * (F.lit(n_all) - F.col("log_price").isNotNull().cast("int")))
    log_estimate = F.coalesce(F.col("_effect"), elsewhere, F.lit(0.0))
    for name in home:
        log_estimate = log_estimate + F.coalesce(f"{name}_effect", F.lit(0.0))
    return rows.select("listing_id", "price", F.exp(log_estimate).alias("estimated_price")) \
        .withColumn("deviation_pct", 100 * (F.col("price").cast("double") - F.col("estimated_price")) / F.col("estimated_price"))
