"""Length buckets with least padding, and token-budget batches inside each bucket.

One aggregation gives the histogram of document lengths over the whole corpus.
Dynamic programming on it finds the bucket limits that add the fewest padding
tokens. The histogram has one row for each length up to 2048 and 1024 for each
doubling after that, so it stays small for any corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestats.llm.tables import numbered

BUCKETS = 16
TOKEN_BUDGET = 65_536
WORD = r"[^\x20\x09-\x0D]+"


def bucket_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper limits of at most `buckets` length ranges with the least total padding.

    `lengths` are distinct and ascending. Every document is padded to its range's limit.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    docs = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    best = lengths * docs[1:]
    back = np.zeros((buckets, n), np.int64)
    for k in range(1, buckets):
        now = best.copy()
        for j in range(k, n):
            cost = best[:j] + lengths[j] * (docs[j + 1] - docs[1: j + 1])
            at = int(cost.argmin())
            if cost[at] < now[j]:
                now[j], back[k, j] = cost[at], at + 1
        best = now
    limits, j = [], n - 1
    for k in range(buckets - 1, -1, -1):
        limits.append(int(lengths[j]))
        if not back[k, j]:
            if k and best is not None and j:
                continue
            break
        j = back[k, j] - 1
    return sorted(set(limits))


def pack(documents: DataFrame, length: Column | None = None, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Assign every document to a length bucket and to a batch of at most `budget` padded tokens.

    Returns `doc_id, n_tokens, bucket, padded_tokens, batch, place`, one row for
    each row given. `length` is the token count of a row; by default the number of
    words of `text`. Null and empty texts have length 0. Batches are filled in an
    order fixed by a hash of `doc_id`, all but the last of a bucket fully; a
    document longer than the budget has a batch of its own. Nothing is cut or left out.
    """
    length = F.regexp_count("text", F.lit(WORD)) if length is None else length
    sized = documents.select("doc_id", F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))) - 10, F.lit(0)))
    histogram = (sized.groupBy((F.ceil(F.col("n_tokens") / step) * step).cast("long").alias("bin"))
                 .agg(F.count("*").alias("n"), F.max("n_tokens").alias("longest")).orderBy("bin").toPandas())
    limits = bucket_limits(histogram["longest"].to_numpy(np.float64), histogram["n"].to_numpy(np.float64), buckets) or [0]
    table = F.array(*[F.lit(x).cast("long") for x in limits])
    bucketed = (sized.withColumn("bucket", F.size(F.filter(table, lambda x: x < F.col("n_tokens"))))
                .withColumn("padded_tokens", F.element_at(table, F.col("bucket") + 1)))
    per_batch = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_tokens", F.lit(1))), F.lit(1))
    return (numbered(bucketed, ["bucket"], [F.xxhash64("doc_id"), "doc_id"], "at")
            .withColumns({"batch": F.floor(F.col("at") / per_batch).cast("long"), "place": F.pmod("at", per_batch).cast("long")})
            .select("doc_id", "n_tokens", "bucket", "padded_tokens", "batch", "place"))
