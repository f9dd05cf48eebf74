"""Near-duplicate vectors from sorted projection passes.

In each pass the vectors of a label are put in the lexicographic order of
their random hash bits, and each one is compared with a bounded window of
those that follow.  Close vectors share most hash bits, so some pass puts them
near each other; links from all passes are united into groups.  The links of a
vector are then counted against its whole group, whatever the group's size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.shared import broadcast_up_to, connected_components, table
from closingbell.sinks.staging import stage

PASSES = 8  # for labels of up to PASSES_HOLD vectors; larger ones get more, see pass_count
PASSES_HOLD = 100_000
BITS = 60  # hash bits per pass, the first projection first
WINDOW = 1000  # following vectors compared with each one
BLOCK = 2000  # vectors compared by one task step
MEMBERS = 10_000  # vectors of a group compared with as many others by one task
LARGE_GROUPS = 1_000_000  # sizes of so many groups are sent to every task
SLICE = 500  # rows of a similarity matrix held at a time
SEED = 11


def pass_count(largest: int) -> int:
    """Passes for a largest label of ``largest`` vectors.

    The chance that one pass brings a close pair into one window falls with the
    fifth root of the number of vectors about them, so passes grow alike.
    """
    return int(np.ceil(PASSES * max(1.0, largest / PASSES_HOLD) ** 0.2))


def hash_keys(vectors: pd.Series, passes: int) -> np.ndarray:
    """For each vector, one number per pass whose order is the lexicographic order of its hash bits."""
    keys = np.empty((len(vectors), passes), np.int64)
    sizes = vectors.map(len)
    for size in sizes.unique():
        rows = np.flatnonzero(sizes == size)
        planes = np.random.default_rng([SEED, size]).standard_normal((size, passes * BITS))
        side = np.stack(vectors.iloc[rows].to_list()).astype(float) @ planes > 0
        keys[rows] = side.reshape(-1, passes, BITS) @ (1 << np.arange(BITS)[::-1])
    return keys


def ranked(classes: DataFrame, passes: int) -> DataFrame:
    """The place of each class (``id, label, vector``) in every one of ``passes``, counted over the whole table.

    The rows of all passes are sorted once, over range partitions; places are
    counted within partitions and shifted by the sizes of earlier ones.
    """

    def keyed(batches):
        for batch in batches:
            keys = hash_keys(batch["vector"], passes)
            yield pd.DataFrame({
                "id": np.repeat(batch["id"].to_numpy(), passes), "label": np.repeat(batch["label"].to_numpy(), passes),
                "size": np.repeat(batch["vector"].map(len).to_numpy(), passes),
                "pass": np.tile(np.arange(passes), len(batch)), "key": keys.ravel(),
            })

    rows = stage(classes.select("id", "label", "vector").mapInPandas(keyed, "id long, label string, size int, pass int, key long"), "hash-keys")
    counted = stage(rows.orderBy("pass", "label", "size", "key", "id").select("id", "pass", F.monotonically_increasing_id().alias("at")), "sorted")
    part = F.shiftright("at", 33)
    sizes = {r.part: r.n for r in counted.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[p] for p in sorted(sizes))]).tolist()))
    shifts = classes.sparkSession.createDataFrame([*before.items()], "part long, before long") if before else None
    placed = counted.withColumn("part", part)
    placed = placed.join(F.broadcast(shifts), "part") if before else placed.withColumn("before", F.lit(0))
    return placed.select("id", "pass", (F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("rank"))


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    unit = np.stack(vectors.to_list()).astype(float)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def compare_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the vectors of a block and those up to ``WINDOW`` places after them.

    Returns each linked vector with one member of its group in this block.
    """
    rows = rows.sort_values("rank", ignore_index=True)
    rank = rows["rank"].to_numpy()
    own = np.flatnonzero(rank // BLOCK == rows["block"].iloc[0])
    root = np.arange(len(rows))
    found_a, found_b = [], []
    group = rows["label"] + "/" + rows["vector"].map(len).astype(str)
    for members in rows.groupby(group).indices.values():
        unit = unit_vectors(rows["vector"].iloc[members])
        first = np.flatnonzero(np.isin(members, own))
        a, b = np.nonzero(unit[first] @ unit.T >= threshold)
        a, b = members[first[a]], members[b]
        ahead = (rank[b] > rank[a]) & (rank[b] - rank[a] <= WINDOW)
        found_a.append(a[ahead])
        found_b.append(b[ahead])
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    linked = np.unique(np.concatenate([a, b]))
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def count_links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For each class in ``rows``, the vectors of other classes of its group that are close to it.

    ``rows`` are whole groups, or two parts of one group, which are compared
    with each other only.
    """
    ids, copies, links = rows["id"].to_numpy(), rows["copies"].to_numpy(float), np.zeros(len(rows))
    across = rows["one"].iloc[0] != rows["other"].iloc[0]
    for members in rows.groupby("component_id").indices.values():
        unit = unit_vectors(rows["vector"].iloc[members])
        first = rows["part"].to_numpy()[members] == rows["one"].iloc[0] if across else np.ones(len(members), bool)
        left, right = np.flatnonzero(first), np.flatnonzero(~first) if across else np.arange(len(members))
        for start in range(0, len(left), SLICE):
            some = left[start : start + SLICE]
            close = unit[some] @ unit[right].T >= threshold
            if across:
                links[members[right]] += copies[members[some]] @ close
            else:
                close[np.arange(len(some)), some] = False
            links[members[some]] += close @ copies[members[right]]
    return pd.DataFrame({"id": ids, "links": links.astype(np.int64)})


def links_in_groups(classes: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``id, links`` of every class in ``components`` (``id, component_id``).

    Small groups share tasks.  A group of more than ``MEMBERS`` classes is cut
    into parts, and every pair of parts is a task of its own; only counts leave it.
    """
    sizes = stage(components.groupBy("component_id").agg(F.count("*").alias("size")).where(F.col("size") > MEMBERS), "large-groups")
    bins = components.count() // MEMBERS + 1
    parts = F.coalesce(F.ceil(F.col("size") / MEMBERS), F.lit(1))
    part = F.pmod(F.xxhash64("id"), parts)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: F.struct(F.least("part", p).alias("one"), F.greatest("part", p).alias("other")))
    dealt = (
        classes.join(components, "id").join(broadcast_up_to(sizes, LARGE_GROUPS), "component_id", "left")
        .withColumn("part", part)
        .withColumn("task", F.when(F.col("size").isNull(), F.pmod(F.xxhash64("component_id"), F.lit(bins))).otherwise(-1 - F.abs("component_id")))
        .select("id", "component_id", "vector", "copies", "part", "task", F.explode(pairs).alias("pair"))
        .select("*", "pair.*").drop("pair")
    )
    counted = dealt.groupBy("task", "one", "other").applyInPandas(lambda rows: count_links(rows, threshold), "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` holds ``vec_id, embedding, label``.  Returns per row
    ``vec_id``; ``n_links``, the vectors linked to it directly;
    ``component_id``, the smallest ``vec_id`` reachable; and ``kept``, whether
    the vector is that one.

    Rows without a label, and vectors that are null, empty or zero or have
    null or non-finite components, link with nothing; so do vectors of
    different length.  Equal vectors are one class and are compared once.
    Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = stage(rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    ranks = stage(ranked(classes, pass_count(largest)), "ranks")
    block = F.floor(F.col("rank") / BLOCK)
    # A vector among the first of its block is also the last part of the windows of the block before.
    blocks = F.when((F.col("rank") % BLOCK < WINDOW) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    dealt = classes.join(ranks, "id").select("id", "label", "vector", "pass", "rank", F.explode(blocks).alias("block"))
    links = stage(dealt.groupBy("pass", "block").applyInPandas(lambda rows: compare_block(rows, threshold), "a long, b long"), "vector-links")
    components = stage(connected_components(links), "vector-groups")
    groups = (
        classes.join(links_in_groups(classes, components, threshold), "id", "left")
        .join(components, "id", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        rows.where(usable).join(groups, ["label", "vector"]).select("vec_id", "n_links", "component_id").union(alone)
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicates(table(spark, data_dir, "embeddings"))
