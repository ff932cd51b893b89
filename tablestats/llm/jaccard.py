"""Exact join of documents on the Jaccard similarity of their word shingles.

The join works in the metric space of shingle sets, whose distance is the number
of shingles that only one of two sets has. The pivots are the shingles of the
corpus, the frequent ones last. A document belongs to the region of its first
pivot. How far a document lies from another pivot of its own is the number of its
shingles that come before it, which one added or removed shingle changes by at
most one: the triangle inequality. So two documents as near as the threshold
asks meet in the region of a pivot that lies within the first quarter of both
(for a threshold of three quarters), and only these boundary regions get a copy
of the document's number. A little further on they must have met in several
regions, which texts that only share a phrase never do.

Documents that meet often enough form a neighbourhood, and no link leaves it. Large
neighbourhoods are cut into blocks that are joined by themselves, together with
some documents common to all blocks; then only documents outside the largest
component so formed are joined with the other blocks. All comparisons are exact
and stay inside tasks: what tasks return grows with the number of documents,
never with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestats.llm.components import connected_components
from tablestats.llm.hashing import mix, shingle_sets, slices, words
from tablestats.llm.tables import maybe_among, partitions, stored

SHINGLE_WORDS = 5
#: Least similarity of linked documents, as a fraction.
SIMILARITY = (3, 4)
#: Shingles counted together when looking for frequent ones, and the most frequent ones kept.
COUNTED_TOGETHER = 4 << 20
FREQUENT = 700_000
BLOCK = 256
COMMON = 16
#: Linked documents have to meet once, and once more for so many shingles of the smaller one.
MEET_EVERY = 16
#: Most documents of a region that are taken in pairs; those of a larger region are taken as a chain.
PAIRED = 8
#: Shingles of all sets for which one more bucket of pivots is made; about a third of them are pivots.
BUCKET_SHINGLES = 8 << 20
#: Bits of a set's number that go along with its pivots.
SET_BITS = 48


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit number of a shingle set, equal for equal sets."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def frequent_shingles(texts: DataFrame, most: int = FREQUENT) -> dict[str, np.ndarray]:
    """The shingles that most documents share, at most `most` of them, in ascending order with their counts.

    Every text is read. A shingle is counted where it repeats among the documents
    of a task, as any frequent one does; the counts only order the pivots.
    """
    def count(sets: list[np.ndarray]) -> pa.RecordBatch:
        every = np.sort(np.concatenate(sets))
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        n = np.diff([*first, len(every)])
        return pa.record_batch({"shingle": every[first[n > 1]].view(np.int64), "n": n[n > 1]})

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        sets, size = [], 0
        for batch in slices(batches, "text"):
            for s in shingle_sets(words(batch.column("text"), fold_case=True), SHINGLE_WORDS):
                if len(s) and (number := set_number(s)) not in seen:
                    seen.add(number)
                    sets.append(s)
                    size += len(s)
            if size >= COUNTED_TOGETHER:
                yield count(sets)
                sets, size = [], 0
        if sets:
            yield count(sets)

    counts = stored(texts.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "frequent")
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).collect()
    least, total = 2, 0
    for row in sizes:
        total += row["count"]
        if total > most:
            least = row.n + 1
            break
    rows = counts.where(F.col("n") >= least).select("shingle", F.least("n", F.lit(2 ** 15 - 1)).cast("short").alias("n")).toArrow()
    shingles = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return {"shingles": shingles[order], "counts": rows.column("n").to_numpy()[order]}


def overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every set with every other set."""
    out = np.zeros((len(sets), len(others)), np.float32)
    if len(sets) * len(others) <= 36:
        for i, a in enumerate(sets):
            for j, b in enumerate(others):
                out[i, j] = len(np.intersect1d(a, b, assume_unique=True)) if sets is not others or i < j else out[j, i] if i != j else len(a)
        return out
    mine, theirs = np.concatenate(sets), np.concatenate(others)
    if sets is others:
        common, held = np.unique(mine, return_counts=True)
        common = common[held > 1]
    else:
        common = np.intersect1d(mine, theirs)
    row_of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column_of = np.repeat(np.arange(len(others)), [len(s) for s in others])
    for at in range(0, len(common), 8192):
        part = common[at: at + 8192]
        left, right = (np.zeros((n, len(part)), np.float32) for n in (len(sets), len(others)))
        for grid, values, owner in ((left, mine, row_of), (right, theirs, column_of)):
            place = np.searchsorted(part, values)
            hit = part[np.minimum(place, len(part) - 1)] == values
            grid[owner[hit], place[hit]] = 1
        out += left @ right.T
    return out


def linked(sets: list[np.ndarray], others: list[np.ndarray], similarity: tuple[int, int]) -> np.ndarray:
    """Which sets reach the similarity with which others."""
    both = overlaps(sets, others).astype(np.int64)
    if sets is others:
        np.fill_diagonal(both, [len(s) for s in sets])
    union = np.array([len(s) for s in sets])[:, None] + np.array([len(s) for s in others])[None, :] - both
    return similarity[1] * both >= similarity[0] * union


def _members(table: pa.Table, prefix: str = "") -> tuple[np.ndarray, list[np.ndarray]]:
    """Number and shingles of each set in a table of texts."""
    return table.column(f"{prefix}node").to_numpy(), list(shingle_sets(words(table.column(f"{prefix}text").combine_chunks(), fold_case=True), SHINGLE_WORDS))


def _block_links(similarity: tuple[int, int]):
    """Links inside a block: every node with one node for all that are connected there."""
    def run(table: pa.Table) -> pa.Table:
        nodes, sets = _members(table)
        near = linked(sets, sets, similarity)
        label = np.arange(len(nodes))
        while True:
            low = np.where(near, label[None, :], len(nodes)).min(axis=1)
            low = low[low]
            if (low == label).all():
                break
            label = low
        return pa.table({"a": nodes, "b": nodes[label]})
    return run


def _outside_links(similarity: tuple[int, int]):
    """Links of outside nodes with a block: one for each component they reach there."""
    def run(block: pa.Table, outside: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if block.num_rows and outside.num_rows:
            _, sets = _members(block)
            part = block.column("component").to_numpy()
            queries, others = _members(outside, "outside_")
            own = outside.column("outside_component").to_numpy()
            near = linked(others, sets, similarity)
            for i, j in zip(*np.nonzero(near & (own[:, None] != part[None, :]))):
                found.append((queries[i], part[j]))
        found = sorted(set(found))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})
    return run


def _without_loners(members: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Leave out texts that have more shingles of their own than a linked text can have.

    They came into a neighbourhood by a passage that they share with others.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            areas = batch.column("area").to_numpy().view(np.uint64)
            sets = [mix(s ^ area).view(np.int64) for s, area in zip(shingle_sets(words(batch.column("text"), fold_case=True), SHINGLE_WORDS), areas)]
            yield pa.record_batch({"node": batch.column("node"), "n": batch.column("n"), "meet": pa.array(np.zeros(len(sets), np.int32)),
                                   "pivots": pa.array(sets, pa.list_(pa.int64()))})

    def held(table: pa.Table) -> pa.Table:
        sets, times = np.unique(_common_pivots(table).column("set").to_numpy(), return_counts=True)
        return pa.table({"set": sets, "times": times.astype(np.int64)})

    part, whole = similarity
    buckets = partitions(members) + (members.agg(F.sum("n")).first()[0] or 0) * whole // BUCKET_SHINGLES
    common = (_packed(members.select("area", "node", "n", "text"), similarity, buckets, shingles)
              .groupBy("bucket").applyInArrow(held, "set long, times long").groupBy("set").agg(F.sum("times").alias("times")))
    kept = members.select("node", "n").join(common, _is_set("set")).where(F.col("times") * whole >= F.col("n") * part)
    return members.join(kept.select("node"), "node", "left_semi")


def _join_blocks(members: DataFrame, parts: DataFrame, similarity: tuple[int, int], block: int) -> DataFrame:
    """Complete the components of neighbourhoods of several blocks.

    Members of a neighbourhood's largest component are linked already, so only the
    others are compared with every block.
    """
    large = stored(members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")), "blocks")
    largest = (large.groupBy("area", "component").agg(F.count("*").alias("n"))
               .groupBy("area").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    outside = large.join(largest, "area").where("component != main")
    groups = outside.groupBy("area").agg(F.ceil(F.count("*") / block).alias("groups"))
    queries = (outside.join(groups, "area").withColumn("group", F.pmod(F.xxhash64("node", F.lit(2)), "groups"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select(*[F.col(c).alias(f"outside_{c}") for c in ("area", "block", "group", "node", "component", "text")]))
    blocks = (large.join(groups, "area").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
              .select("area", "block", "group", "node", "component", "text"))
    across = (blocks.groupBy("area", "block", "group")
              .cogroup(queries.groupBy("outside_area", "outside_block", "outside_group"))
              .applyInArrow(_outside_links(similarity), "a long, b long"))
    return connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(across))


def _packed(rows: DataFrame, similarity: tuple[int, int], buckets: int, choose: Callable = iter) -> DataFrame:
    """Deal the pivots that `choose` makes of the rows out to buckets, in long rows of ten bytes a pivot."""
    part, whole = similarity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in choose(batches):
            lengths = pc.list_value_length(batch.column("pivots")).to_numpy(zero_copy_only=False)
            pivots = batch.column("pivots").flatten().to_numpy().view(np.uint64)
            if not len(pivots):
                continue
            n, meet = (batch.column(c).to_numpy().astype(np.int64) for c in ("n", "meet"))
            # The smaller of two linked sets has their common pivots even earlier.
            nearer = n - -(-2 * part * n // (part + whole)) + meet
            at = np.arange(len(pivots)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            row = (pivots >> np.uint64(32)).astype(np.int64) % buckets * 2 + (at < np.repeat(nearer, lengths))
            order = np.argsort(row, kind="stable")
            first = np.flatnonzero(np.diff(row[order], prepend=-1))
            sets = np.repeat(batch.column("node").to_numpy().view(np.uint64), lengths)[order]
            offsets = pa.array([*first, len(order)], pa.int32())
            columns = {"pivots": pivots[order].astype(np.uint32).view(np.int32), "low": sets.astype(np.uint32).view(np.int32),
                       "high": (sets >> np.uint64(32)).astype(np.uint16).view(np.int16)}
            yield pa.record_batch({"bucket": row[order][first] // 2, "near": pa.array(row[order][first] % 2 == 1),
                                   **{c: pa.ListArray.from_arrays(offsets, pa.array(v)) for c, v in columns.items()}})

    return rows.mapInArrow(run, "bucket long, near boolean, pivots array<int>, low array<int>, high array<short>")


def _common_pivots(table: pa.Table) -> pa.Table:
    """The pivots of a bucket that several sets have, once for each of these sets."""
    pivots, low, high = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("pivots", "low", "high"))
    near = np.repeat(table.column("near").to_numpy(), pc.list_value_length(table.column("pivots")).to_numpy())
    order = np.argsort(pivots)
    same = np.diff(pivots[order]) == 0
    order = order[np.append(same, False) | np.insert(same, 0, False)]
    pivots, near = pivots[order], near[order]
    sets = low[order].view(np.uint32).astype(np.int64) | high[order].view(np.uint16).astype(np.int64) << 32
    # Equal sets of several tasks count once.
    order = np.lexsort((sets, pivots))
    order = order[(np.diff(pivots[order], prepend=0) != 0) | (np.diff(sets[order], prepend=-1) != 0)]
    same = np.diff(pivots[order]) == 0
    order = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    bucket = table.column("bucket")[0].as_py()
    return pa.table({"pivot": pivots[order].view(np.uint32).astype(np.int64) | bucket << 32, "set": sets[order], "near": pa.array(near[order], pa.bool_())})


def _is_set(number: str) -> Column:
    """Whether a set's number in packed rows is that of `node`."""
    return F.col(number) == F.col("node").bitwiseAND(F.lit((1 << SET_BITS) - 1))


def _neighbourhoods(described: DataFrame, similarity: tuple[int, int], texts: DataFrame | None = None, choose: Callable = iter) -> DataFrame:
    """Sets that may be linked, directly or through others: `node, area`.

    Takes `node, n, meet, pivots`; the pivots may come from `texts` by `choose` instead. Nearly all pivots belong to one set alone, so they are moved in a packed form that
    only serves to find the others. Two linked sets have at least `meet` pivots in common,
    by the number of the smaller set. If one of those has a large region, its chain connects
    them; otherwise they are counted as a pair in `meet` small regions.
    """
    part, whole = similarity
    buckets = partitions(described) + (described.agg(F.sum("n")).first()[0] or 0) // BUCKET_SHINGLES
    common = (_packed(described if texts is None else texts, similarity, buckets, choose)
              .groupBy("bucket").applyInArrow(_common_pivots, "pivot long, set long, near boolean"))
    sets = described.where("node is not null").groupBy("node").agg(F.max("n").cast("int").alias("n"), F.max("meet").alias("meet"))
    # Even with the smallest set that it can be linked with, a set has more pivots in common than this.
    fewest = (F.col("meet") - 1) * part / whole
    times = F.count("*").over(Window.partitionBy("set"))
    members = (common.withColumn("times", times).join(sets, _is_set("set")).where(F.col("times") > fewest)
               .select("pivot", "node", "n", F.when(F.col("near"), F.col("meet")).alias("near")))
    region = Window.partitionBy("pivot").orderBy("n", "node")
    # In ascending order of size, a set can only be linked with earlier ones if one of those near the pivot is large enough.
    earlier = region.rowsBetween(Window.unboundedPreceding, -1)
    members = members.withColumns({
        "members": F.count("*").over(Window.partitionBy("pivot")), "before": F.lag("node").over(region),
        "largest": F.max(F.when(F.col("near").isNotNull(), F.col("n"))).over(earlier),
        "others": F.collect_list(F.struct("node", "n", "near")).over(region.rowsBetween(1 - PAIRED, -1))})
    members = members.where(F.col("largest") * whole >= F.col("n") * part)
    single = F.array(F.struct(F.col("before").alias("node"), F.col("n"), F.lit(None).cast("int").alias("near")))
    met = (members.select("node", "n", (F.col("members") > PAIRED).alias("chain"),
                          F.explode(F.when(F.col("members") > PAIRED, single).otherwise(F.col("others"))).alias("other"))
           .where(F.col("chain") | (F.col("other.near").isNotNull() & (F.col("other.n") * whole >= F.col("n") * part)))
           .groupBy(F.col("node").alias("a"), F.col("other.node").alias("b"))
           .agg(F.count("*").alias("times"), F.max("other.near").alias("meet"), F.max("chain").alias("chain")))
    return connected_components(met.where("chain or times >= meet").select("a", "b")).select("node", F.col("component").alias("area"))


def row_key() -> Column:
    """A number for each pair of `doc_id` and `text`, never null."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _grouped(documents: DataFrame, similarity: tuple[int, int], block: int) -> tuple[DataFrame, DataFrame]:
    """Rows with `doc_id, node, n`, the number of their set and its size, and all sets with their `component`.

    `lowest` has the smallest `doc_id` of a set's rows, if any has one, and that row's key.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), row_key().alias("key"))
    part, whole = similarity
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts))

    def meeting(n: int) -> int:
        return min(1 + n // MEET_EVERY, -(-2 * part * n // (part + whole)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(words(batch.column("text"), fold_case=True), SHINGLE_WORDS))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "key": batch.column("key"),
                                   "node": pa.array([set_number(s) if len(s) else None for s in sets], pa.int64()),
                                   "n": pa.array([len(s) for s in sets], pa.int64()), "meet": pa.array([meeting(len(s)) for s in sets], pa.int32())})

    def choose_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, counts = frequent.value["shingles"], frequent.value["counts"]
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            node, size, meet, pivots = [], [], [], []
            for s in shingle_sets(words(batch.column("text"), fold_case=True), SHINGLE_WORDS):
                if not len(s) or (number := set_number(s)) in seen:
                    continue
                seen.add(number)
                node.append(number)
                size.append(len(s))
                meet.append(meeting(len(s)))
                window = len(s) - -(-part * len(s) // whole) + meet[-1]
                if len(hot):
                    place = np.minimum(np.searchsorted(hot, s), len(hot) - 1)
                    rank = np.where(hot[place] == s, counts[place], 0)
                    s = s[np.argsort(rank, kind="stable")] if rank.any() else s
                pivots.append(s[:window].view(np.int64))
            yield pa.record_batch({"node": pa.array(node, pa.int64()), "n": pa.array(size, pa.int64()), "meet": pa.array(meet, pa.int32()),
                                   "pivots": pa.array(pivots, pa.list_(pa.int64()))})

    described = stored(texts.mapInArrow(describe, "doc_id long, key long, node long, n long, meet int"), "shingle-sets")

    near = _neighbourhoods(described, similarity, texts.select("text"), choose_pivots)
    nodes = described.where("node is not null").groupBy("node").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("lowest"), F.max("n").alias("n"))
    areas = near.groupBy("area").agg(F.count("*").alias("members"))
    wanted = nodes.join(near, "node").join(areas, "area").select(
        F.col("lowest.key").alias("wanted"), "node", "n", "area", "members")

    # One text for each node, also where rows repeat.
    found = stored(maybe_among(texts.select("key", "text"), "key", wanted, "wanted").dropDuplicates(["key"])
                   .join(wanted, F.col("key") == F.col("wanted")).select("text", "node", "n", "area", "members"), "neighbourhoods")
    crowded = _without_loners(found.where(F.col("members") > block), similarity)
    sizes = crowded.groupBy("area").agg(F.count("*").alias("left"))
    members = (found.where(F.col("members") <= block).select("text", "node", "area", "members")
               .union(crowded.join(sizes, "area").select("text", "node", "area", "left"))
               .withColumn("blocks", F.ceil(F.col("members") / block))
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))
    members = stored(members, "blocks")

    # A few members that are in every block of a neighbourhood tie its blocks together.
    share = F.pmod(F.xxhash64("node", F.lit(1)), F.col("members")) < COMMON
    spread = members.withColumn("block", F.explode(
        F.when((F.col("blocks") > 1) & share, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))))
    inside = stored(spread.groupBy("area", "block").applyInArrow(_block_links(similarity), "a long, b long"), "links")
    parts = connected_components(inside)

    joined = parts if members.where("blocks > 1").isEmpty() else _join_blocks(members.where("blocks > 1"), parts, similarity, block)

    return described, nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))


def similar_groups(documents: DataFrame, similarity: tuple[int, int] = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Group documents that are linked by near-equal shingle sets, directly or through others.

    Takes `doc_id` (integer) and `text`; returns `doc_id, n_shingles, component_id`,
    one row for each row given. Shingles are five consecutive words with A-Z taken
    as a-z; a shorter text is one shingle. `component_id` is the smallest `doc_id`
    that links lead to. A null, empty or blank text has no shingles and is linked
    with nothing, so it keeps its own `doc_id`; equal texts are always linked.
    A row without `doc_id` is grouped like any other and takes its group's number,
    which is null only if no member has one. An empty table gives an empty result.
    """
    rows, sets = _grouped(documents, similarity, block)
    lowest = sets.groupBy("component").agg(F.min("lowest.doc_id").alias("component_id"))
    result = sets.join(lowest, "component").select(F.col("node").alias("set"), "component_id")
    return (rows.join(result, F.col("node") == F.col("set"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(documents: DataFrame, similarity: tuple[int, int] = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """One row of each group that `similar_groups` finds, with all columns: the one with the smallest `doc_id`.

    A row without `doc_id` is kept only if no other in its group has one. Null,
    empty and blank texts belong to no group, so all their rows stay.
    """
    _, sets = _grouped(documents, similarity, block)
    kept = stored(sets.groupBy("component").agg(F.min("lowest").alias("lowest")).select(F.col("lowest.key").alias("_kept")), "kept")
    rows = documents.withColumn("_key", row_key())
    chosen = (maybe_among(rows, "_key", kept, "_kept").dropDuplicates(["_key"])
              .join(kept, F.col("_key") == F.col("_kept"), "left_semi").select(*documents.columns))
    has_words = F.coalesce(F.regexp_like("text", F.lit(r"[^ \x09-\x0D]")), F.lit(False))
    return chosen.union(documents.where(~has_words))
