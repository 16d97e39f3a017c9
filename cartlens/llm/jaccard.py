"""Near duplicates by Jaccard similarity of word n-grams, filtered under several global orders of the n-grams.

Two similar sets share an n-gram among the first few of each under any global
order. Pairs must pass this filter under every one of ORDERS orders, each with
the commonest n-grams last, before the sets themselves are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.components import connected_components
from cartlens.sources.workspace import checkpoint_root

ORDERS = 3
#: So many of the commonest n-grams come last in every order. Any number gives right results; more give fewer candidates.
COMMON = 1 << 19
#: N-grams among which a task looks for repeated ones at a time.
GRAMS_AT_ONCE = 1 << 21
#: Buckets of the table that knows common n-grams by their top bits; rare ones of the same buckets come last, too.
BUCKET_BITS = 23
#: Bits for each wanted text in the map that picks texts where they are read, and the digits of its greatest length.
#: Any numbers give right results; fewer bits let more other texts through.
BITS_PER_TEXT = 16
MAP_DIGITS = 30
#: Sets that share an early n-gram are paired up to this number; more are chained and compared in one cluster.
GROUP = 16
#: N-grams that one task compares; larger clusters are cut into blocks of this size, and every two blocks are compared.
GRAMS_PER_BLOCK = 1 << 20
ALL_ORDERS = (1 << ORDERS) - 1
LINK = -1
POSTED = "key long, set_id long, info int"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a UTF-8 text, A-Z in lower case; a shorter text is one n-gram."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    grams = np.full(count, size, np.uint64)
    for i in range(size):
        grams = grams * _ODD + hashes[i : i + count]
    return np.unique((grams ^ (grams >> np.uint64(31))).view(np.int64))


def set_id_of(grams: np.ndarray) -> int:
    """The 64-bit name of a set of n-grams."""
    return xxhash.xxh64_intdigest(grams.tobytes()) - (1 << 63)


def first_grams(grams: np.ndarray, order: int, common: np.ndarray, percent: int) -> np.ndarray:
    """The first n-grams of a set under one order, as many as two similar sets need to share one.

    ``common`` has a frequency class for every bucket of n-grams, 0 for rare
    ones. Classes come in turn; within a class every order has its own sequence.
    """
    take = len(grams) - -(-len(grams) * percent // 100) + 1
    if take >= len(grams):
        return grams
    bits = grams.view(np.uint64)
    places = (bits ^ np.uint64(order)) * (_ODD + np.uint64(2 * order))
    places = (places ^ (places >> np.uint64(29))) * _ODD >> np.uint64(8)
    places |= common[bits >> np.uint64(64 - BUCKET_BITS)].astype(np.uint64) << np.uint64(56)
    return grams[np.argpartition(places, take - 1)[:take]]


def similar_sets(sets: Sequence[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets with a Jaccard similarity of at least ``percent``, as a spanning forest.

    Sets are taken by size, so those near enough in size are neighbours, and a
    set is only compared while some of them are not connected with it yet.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.r_[0, np.cumsum(sizes)]
    grams = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    root, held, links = np.arange(len(sets)), np.zeros(len(grams), bool), []
    ends = np.searchsorted(sizes * percent, sizes * 100, side="right")
    for i, end in enumerate(ends):
        if (root[i + 1 : end] == root[i]).all():
            continue
        own = grams[starts[i] : starts[i + 1]]
        held[own] = True
        shared = np.add.reduceat(held[grams[starts[i + 1] : starts[end]]], starts[i + 1 : end] - starts[i + 1], dtype=int)
        held[own] = False
        near = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 : end] - shared)) + i + 1
        groups, first = np.unique(root[near], return_index=True)
        links += [(order[i], order[j]) for g, j in zip(groups, near[first]) if g != root[i]]
        root[np.isin(root, groups)] = root[i]
    return links


def _common_grams(texts: DataFrame, size: int) -> np.ndarray:
    """The frequency class of every bucket of n-grams: 0, or the number of binary digits of its commonest one's count."""

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for text in (t for batch in batches for t in batch["text"]):
            grams = ngrams(text, size)
            if sets.setdefault(xxhash.xxh64_intdigest(grams), grams) is grams:
                held += len(grams)
            if held > GRAMS_AT_ONCE:
                yield found(sets)
                sets, held = {}, 0
        if sets:
            yield found(sets)

    def found(sets: dict[int, np.ndarray]) -> pd.DataFrame:
        grams, count = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        return pd.DataFrame({"gram": grams[count > 1], "n": count[count > 1]})

    counts = texts.select("text").mapInPandas(repeated, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    common = counts.orderBy(F.desc("n"), "gram").limit(COMMON).toArrow()
    grams, n = (common[c].to_numpy() for c in ("gram", "n"))
    classes = np.zeros(1 << BUCKET_BITS, np.uint8)
    np.maximum.at(classes, grams.view(np.uint64) >> np.uint64(64 - BUCKET_BITS), np.frexp(n)[1].astype(np.uint8))
    return classes


def marked(places: DataFrame) -> Callable[[Column], Column]:
    """A filter for 64-bit hashes that passes all ``places`` and few others.

    It is a map of bits, so that every task can hold it, and big rows need not be shuffled to find the wanted ones.
    """
    digits = min(MAP_DIGITS, max(6, (BITS_PER_TEXT * places.count()).bit_length()))
    at = F.shiftrightunsigned(places.columns[0], 64 - digits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(64)).cast("int"))
    words = places.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << digits - 6, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    @F.pandas_udf("boolean")
    def is_marked(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy().view(np.uint64) >> np.uint64(64 - digits)
        return pd.Series((bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool))

    return is_marked


def posted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for every early n-gram of every set, from frames of (set_id, size, order, early).

    Of the sets of one batch that share a very common n-gram only one has a row; the others are linked with it.
    """
    for batch in batches:
        if not len(batch):
            continue
        row = np.repeat(np.arange(len(batch)), batch["early"].map(len))
        grams, orders = np.concatenate(batch["early"].to_numpy()), batch["order"].to_numpy()[row]
        keys = (grams.view(np.uint64) * _ODD + orders.astype(np.uint64)).view(np.int64)
        at = np.argsort(keys, kind="stable")
        keys, row, orders = keys[at], row[at], orders[at]
        first = np.r_[True, keys[1:] != keys[:-1]]
        group = np.cumsum(first) - 1
        many = np.bincount(group)[group] > GROUP
        ids, sizes = batch["set_id"].to_numpy()[row], batch["size"].to_numpy()[row]
        sent = first | ~many
        bits = np.where(many[sent], ALL_ORDERS, 1 << orders[sent])
        yield pd.DataFrame({"key": keys[sent], "set_id": ids[sent], "info": sizes[sent] << ORDERS | bits})
        linked = pd.DataFrame({"key": ids[first][group[~sent]], "set_id": ids[~sent]})
        yield linked.drop_duplicates().assign(info=LINK)


def _shared_early(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b, orders) for sets that share an early n-gram: the orders under which they do, as bits.

    ``rows`` come from :func:`posted`. An early n-gram of more than GROUP sets
    gives no pairs but a chain of links with all bits. Those of one batch are
    already linked there, so that a very common n-gram sends one row for each
    batch.
    """

    def paired(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        links = batch[batch["info"] == LINK]
        shared = batch[(batch["info"] != LINK) & batch["key"].duplicated(keep=False)]
        keys, ids, info = (shared[c].to_numpy() for c in ("key", "set_id", "info"))
        group = np.cumsum(np.r_[True, keys[1:] != keys[:-1]][: len(keys)]) - 1
        size, orders = info >> ORDERS, info & ALL_ORDERS
        many = (np.bincount(group) > GROUP) | (np.bincount(group, orders == ALL_ORDERS) > 0)
        found = [(links["key"], links["set_id"], np.full(len(links), ALL_ORDERS))]
        for shift in range(1, min(GROUP, len(keys))):
            left, right = slice(None, -shift), slice(shift, None)
            near = np.minimum(size[left], size[right]) * 100 >= np.maximum(size[left], size[right]) * percent
            chained, same = many[group[right]], group[left] == group[right]
            if not same.any():
                break
            at = np.flatnonzero(same & (ids[left] != ids[right]) & np.where(chained, shift == 1, near))
            found.append((ids[at], ids[at + shift], np.where(chained[at], ALL_ORDERS, orders[at])))
        yield pd.DataFrame(dict(zip(("a", "b", "orders"), map(np.concatenate, zip(*found)))))

    pairs = _by_key(rows.repartition("key").sortWithinPartitions("key", "set_id"), paired, "a long, b long, orders int")
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.bit_or("orders").alias("orders"))


def _by_key(rows: DataFrame, whole: Callable[[pd.DataFrame], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Apply ``whole`` to batches of ``rows``, which are sorted by ``key``, without cutting a key."""

    def batched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            keys = batch["key"].to_numpy()
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if last or (rest and len(keys) and rest[-1]["key"].iloc[-1] != keys[0]):
                yield from whole(pd.concat([*rest, batch.iloc[:last]], ignore_index=True))
                rest = []
            if len(keys):
                rest.append(batch.iloc[last:])
        if rest:
            yield from whole(pd.concat(rest, ignore_index=True))

    return rows.mapInPandas(batched, schema)


def _links(clustered: DataFrame, percent: int) -> DataFrame:
    """(a, b) that connect all similar sets of each cluster; ``clustered`` is (cluster, blocks, set_id, grams)."""
    groups = (
        clustered
        .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "set_id", "grams")
    )

    def compare(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys, ids, sets = (batch[c].to_numpy() for c in ("key", "set_id", "grams"))
        cuts = [*np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]).tolist(), len(keys)]
        found = [(ids[a + i], ids[a + j]) for a, b in zip(cuts, cuts[1:]) if b > a + 1 for i, j in similar_sets(sets[a:b], percent)]
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return _by_key(groups.repartition("key").sortWithinPartitions("key"), compare, "a long, b long")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    Rows are linked if the Jaccard similarity of their sets of ``size``-word
    n-grams is at least ``percent``; linked rows share a component, named by
    its smallest doc_id. Null texts and texts without words have an empty set
    and stay alone. Rows that repeat a doc_id stay separate rows; a null doc_id
    names no component unless all of it are null. An empty table gives none.

    N-grams and sets are told apart by 64-bit hashes.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))
    common = _common_grams(texts, size)

    @F.pandas_udf("set_id long, size long, early array<long>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            out = []
            for grams in (ngrams(t, size) for t in batch):
                set_id = set_id_of(grams)
                new = len(grams) and set_id not in seen
                seen.add(set_id)
                out.append((set_id, len(grams), first_grams(grams, 0, common, percent) if new else None))
            yield pd.DataFrame(out, columns=["set_id", "size", "early"])

    rows = texts.select("doc_id", "text_hash", measured("text").alias("m")).select("doc_id", "text_hash", "m.*").checkpoint()

    def sets_of(pairs: DataFrame, columns: Callable[[np.ndarray], dict], schema: str, as_rows: Callable[[Iterator], Iterator] = iter) -> DataFrame:
        """(set_id, ...) with ``columns`` of the n-grams, for every set in ``pairs`` and a few others.

        ``as_rows`` makes other rows of them in the same Python process; a second step would need one more for each task.
        One text of each set is picked where it is read, since shuffling the texts would take more disk than all else.
        """
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        holder = rows.join(wanted, "set_id").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("m"))
        is_holder = marked(holder.select(F.xxhash64("m.doc_id", "m.text_hash").alias("place")).checkpoint())

        def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                sets = [grams for grams in (ngrams(t, size) for t in batch["text"]) if len(grams)]
                if sets:
                    yield pd.DataFrame([{"set_id": set_id_of(grams), **columns(grams)} for grams in sets])

        return texts.where(is_holder(F.xxhash64("doc_id", "text_hash"))).select("text").mapInPandas(lambda batches: as_rows(described(batches)), schema)

    early = rows.where("early is not null").select("set_id", "size", F.lit(0).alias("order"), "early")
    pairs = _shared_early(early.mapInPandas(posted, POSTED), percent).checkpoint()
    for order in range(1, ORDERS):

        def further(grams: np.ndarray, order: int = order) -> dict:
            return {"size": len(grams), "order": order, "early": first_grams(grams, order, common, percent)}

        shared = _shared_early(sets_of(pairs, further, POSTED, posted), percent)
        passed = (1 << order + 1) - 1
        both = pairs.unionByName(shared).groupBy("a", "b").agg(F.bit_or("orders").alias("orders"))
        pairs = both.where(F.col("orders").bitwiseAND(F.lit(passed)) == passed).checkpoint()

    clusters = connected_components(pairs, "a", "b").select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    sizes = rows.select("set_id", "size").distinct().join(clusters, "set_id").groupBy("cluster").agg(F.sum("size").alias("size"))
    clusters = clusters.join(sizes, "cluster").select("set_id", "cluster", F.ceil(F.col("size") / GRAMS_PER_BLOCK).alias("blocks"))
    sets = sets_of(pairs, lambda grams: {"grams": grams}, "set_id long, grams array<long>").join(clusters, "set_id")
    linked = connected_components(_links(sets, percent).checkpoint(), "a", "b").withColumnRenamed("node", "set_id")

    nodes = rows.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("first")).join(linked, "set_id", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "set_id"))
    named = nodes.join(nodes.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
