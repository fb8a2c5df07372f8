"""A yearly price index at constant quality.

The logarithm of every price is explained by one effect each for the year and for what
is sold.  The effects of all categories together are the solution of the normal
equations.  Their entries are counts of listings that share two categories, and sums of log prices,
so Spark adds them up, and what remains is a matrix with a row per category, whatever
the number of listings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a direction's weight below which the data do not determine it.
UNDETERMINED = 1e-11


def _normal_equations(cells: DataFrame, columns: Sequence[str]) -> tuple[list[tuple[str, object]], np.ndarray, np.ndarray]:
    """The categories as (column, value as text), the counts of shared listings, and the sums of log prices."""
    labels = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    marked = cells.select("n", "total", labels.alias("labels"))
    single = marked.select("n", "total", F.explode("labels").alias("a")).groupBy("a") \
        .agg(F.sum("total").alias("total")).collect()
    pairs = marked.select("n", F.explode("labels").alias("a"), "labels").select("n", "a", F.explode("labels").alias("b")) \
        .groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    names = [tuple(r.a) for r in single]
    place = {name: i for i, name in enumerate(names)}
    matrix = np.zeros((len(names), len(names)))
    for r in pairs:
        matrix[place[tuple(r.a)], place[tuple(r.b)]] = r.n
    return names, matrix, np.array([r.total for r in single])


def constant_quality_index(sales: DataFrame, qualities: Sequence[str], year_col: str = "year",
                           price_col: str = "price") -> DataFrame:
    """One row per year: year, listing_count, index_value (100 in the earliest year).

    ``sales`` has positive prices.  Every distinct value of a quality is a category, and so is NULL.
    ``index_value`` is NULL where the data do not say how a year compares with the earliest, for
    example if the two have no category in common, not even through other years.  An empty table gives no rows.

    The driver solves equations with one row per category; their number must stay in the thousands.
    """
    columns = [year_col, *qualities]
    log_price = F.ln(F.col(price_col).cast("double"))
    cells = sales.groupBy(*columns).agg(F.count("*").alias("n"), F.sum(log_price).alias("total"))
    names, matrix, total = _normal_equations(cells, columns)
    counts = dict(zip(names, np.diag(matrix)))
    years = sorted((int(value), i) for i, (column, value) in enumerate(names) if column == year_col)
    rows = []
    if years:
        # Every listing has one category of each column, so all equations share the mean log price.
        total = total - np.diag(matrix) * (sum(total[i] for _, i in years) / sum(matrix[i, i] for _, i in years))
        scale = 1 / np.sqrt(np.diag(matrix))
        weight, direction = np.linalg.eigh(matrix * np.outer(scale, scale))
        free = weight <= UNDETERMINED * weight.max()
        known = direction[:, ~free]
        effect = scale * (known @ ((known.T @ (scale * total)) / weight[~free]))
        loose = scale[:, None] * direction[:, free]
        first = years[0][1]
        for year, i in years:
            determined = np.all(np.abs(loose[i] - loose[first]) <= 1e-6 * np.abs(loose).max(axis=0, initial=0))
            rows.append((year, int(counts[names[i]]),
                         float(100 * np.exp(effect[i] - effect[first])) if determined else None))
    return sales.sparkSession.createDataFrame(rows, "year int, listing_count long, index_value double")
