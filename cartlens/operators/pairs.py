"""Products left together in abandoned carts, counted as a blocked sparse matrix product.

With A the carts x products incidence matrix of abandoned cart lines, the
number of carts holding both p and q is (AᵀA)[p, q]. Carts are cut into
chunks and products into blocks by hash; every (chunk, block pair) task
multiplies two small dense slices of A with NumPy, and Spark adds the
chunk results. Each block task's input is bounded by the chunk and block
sizes, whatever the size of a cart.

Sending a cart of k products through the blocks costs k x blocks rows, while
listing its pairs costs about k x k / 2, so small carts list their pairs with
a self-join on the cart (bounded per cart) and only large carts take the
blocks. Cart sizes are joined back with a salted join, so a cart holding a
large share of all lines is spread over several tasks.
"""

from __future__ import annotations

import math
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.carts import abandoned_rows
from cartlens.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys, salted_join

PAIR_SCHEMA = "product_a string, product_b string, carts bigint"


def abandoned_lines(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY, known_users: bool = True) -> DataFrame:
    """Distinct (landing_date, user_id, product_id) among abandoned rows with a product.

    ``known_users=False`` keeps rows of a null user (always abandoned) as their own line.
    """
    rows = abandoned_rows(events, policy=policy).where(F.col("product_id").isNotNull())
    if known_users:
        rows = rows.where(F.col("user_id").isNotNull())
    return (
        rows
        .select("landing_date", "user_id", "product_id")
        .distinct()
    )


def _block_product(pdf: pd.DataFrame) -> pd.DataFrame:
    """Co-occurrence counts between the two product blocks of one cart chunk."""
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    cart_ix, _ = pd.factorize(pdf["cart"])
    n_carts = int(cart_ix.max()) + 1 if len(cart_ix) else 0

    def incidence(block: int) -> tuple[np.ndarray, np.ndarray]:
        part = pdf["block"].to_numpy() == block
        prod_ix, names = pd.factorize(pdf["product_id"].to_numpy()[part])
        m = np.zeros((n_carts, len(names)), dtype=np.int64)
        m[cart_ix[part], prod_ix] = 1
        return m, np.asarray(names, dtype=object)

    a, names_a = incidence(bi)
    if bi == bj:
        b, names_b = a, names_a
    else:
        b, names_b = incidence(bj)
    counts = a.T @ b
    rows, cols = np.nonzero(counts)
    left, right, n = names_a[rows], names_b[cols], counts[rows, cols]
    if bi == bj:
        # One block against itself: the matrix is symmetric, keep each pair once.
        keep = left < right
        left, right, n = left[keep], right[keep], n[keep]
    else:
        # Two blocks hold disjoint products: each pair occurs once; put it in name order.
        swap = left > right
        left, right = np.where(swap, right, left), np.where(swap, left, right)
    return pd.DataFrame({"product_a": left, "product_b": right, "carts": n})


def co_abandoned_pairs(
    events: DataFrame,
    min_carts: int = 1,
    carts_per_chunk: int = 4096,
    products_per_block: int = 512,
    max_listed_cart: int | None = None,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Pairs (product_a < product_b) held together by at least ``min_carts`` abandoned carts, with the count.

    A cart is (landing_date, user_id); a product is in it when the cart has an
    abandoned row of that product. Chunk and block counts come from the
    numbers of carts and products (two scalars), so task inputs stay bounded
    as the data grows. Carts of at most ``max_listed_cart`` products (by
    default the size below which listing is cheaper than the blocks, at least
    64 and at most 2048) list their pairs; larger carts send each line to one
    task per product block.
    """
    lines = abandoned_lines(events, policy)
    stats = lines.agg(
        F.count_distinct("product_id").alias("products"), F.count_distinct("landing_date", "user_id").alias("carts")
    ).first()
    blocks = max(1, math.ceil((stats["products"] or 0) / products_per_block))
    chunks = max(1, math.ceil((stats["carts"] or 0) / carts_per_chunk))
    listed = max_listed_cart if max_listed_cart is not None else min(max(2 * blocks, 64), 2048)

    cart = ["landing_date", "user_id"]
    sizes = lines.groupBy(*cart).agg(F.count(F.lit(1)).alias("_k")).checkpoint()
    sized = salted_join(lines, sizes, cart, "inner", hot_keys(sizes, cart, "_k", policy), spread_by=["product_id"])
    small = sized.where(F.col("_k") <= listed).select(*cart, "product_id")
    large = sized.where(F.col("_k") > listed).select(*cart, "product_id")

    a, b = small.alias("a"), small.alias("b")
    listed_pairs = a.join(b, cart).where(F.col("a.product_id") < F.col("b.product_id")).select(
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
        F.lit(1).cast("bigint").alias("carts"),
    )

    tagged = large.select(
        F.concat_ws("|", F.col("landing_date").cast("string"), "user_id").alias("cart"),
        "product_id",
        F.pmod(F.xxhash64("landing_date", "user_id"), F.lit(chunks)).alias("chunk"),
        F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int").alias("block"),
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    spread = tagged.select("*", other).select(
        "cart", "product_id", "chunk", "block",
        F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"),
    )
    partial = spread.groupBy("chunk", "bi", "bj").applyInPandas(_block_product, PAIR_SCHEMA)
    return (
        listed_pairs.unionByName(partial)
        .groupBy("product_a", "product_b")
        .agg(F.sum("carts").cast("bigint").alias("carts"))
        .where(F.col("carts") >= min_carts)
    )
