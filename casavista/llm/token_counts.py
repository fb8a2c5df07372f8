"""Token totals of a corpus for every context limit, from one exact histogram.

The documents are encoded once and counted by their number of tokens.  The
histogram is as long as there are different lengths.  Sums over all longer
documents then answer every question about lengths without touching the corpus.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casavista.llm.tokens import piece_encoder, tokenizer_file
from casavista.llm.words import text_slices
from casavista.session import work_root

LENGTHS_PER_BAND = 1024


def length_histogram(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """How many documents have each number of tokens: n_tokens, docs.

    Null and empty texts have 0 tokens.  Repeated rows count as often as they
    occur.  An empty table gives an empty histogram.  Other columns are not read.
    """
    path = tokenizer or tokenizer_file()

    def count(batches):
        encoder = piece_encoder(path)
        for batch in batches:
            for a, b in text_slices(batch, 0):
                yield pa.record_batch([pa.array(encoder.lengths(batch.column(0)[a:b]))], ["n_tokens"])

    return docs.select(F.col(text_col)).mapInArrow(count, "n_tokens long") \
        .groupBy("n_tokens").agg(F.count("*").alias("docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Per length, what a context limit of that many tokens would keep.

    Returns n_tokens, docs, tokens, docs_longer, tokens_longer, truncated_tokens (all
    tokens that are left if every document is cut to n_tokens) and quantile (the
    share of documents of at most n_tokens).  For a limit L between two lengths, the
    row below it answers: truncated_tokens + (L - n_tokens) * docs_longer.

    Sums run within bands of lengths and then over the totals of the bands, so no
    task sorts the whole histogram.  The histogram is checkpointed, because it is read
    twice and costs an encoding of the corpus.
    """
    work_root(histogram.sparkSession)
    histogram = histogram.checkpoint()
    rows = histogram.select("n_tokens", "docs", (F.col("n_tokens") * F.col("docs")).alias("tokens"),
                            F.floor(F.col("n_tokens") / LENGTHS_PER_BAND).alias("band"))
    above = Window.orderBy(F.desc("band"))
    bands = rows.groupBy("band").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t")) \
        .select("band", (F.sum("d").over(above) - F.col("d")).alias("docs_above"),
                (F.sum("t").over(above) - F.col("t")).alias("tokens_above"),
                F.sum("d").over(Window.partitionBy()).alias("all_docs"),
                F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    inside = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    return rows.withColumns({"d": F.sum("docs").over(inside) - F.col("docs"),
                             "t": F.sum("tokens").over(inside) - F.col("tokens")}) \
        .join(bands, "band") \
        .select("n_tokens", "docs", "tokens", (F.col("d") + F.col("docs_above")).alias("docs_longer"),
                (F.col("t") + F.col("tokens_above")).alias("tokens_longer"), "all_docs", "all_tokens") \
        .select("n_tokens", "docs", "tokens", "docs_longer", "tokens_longer",
                (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer"))
                .alias("truncated_tokens"),
                (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile"))
