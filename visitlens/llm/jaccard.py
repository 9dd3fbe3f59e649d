"""Near-duplicate documents: an exact Jaccard join of shingle sets.

Two sets that are similar enough differ in few shingles. Every set is dealt
by hash into one block more than that, and each block is kept as the XOR of
its shingles' hashes: the parity sketch of the block. Two similar sets then
agree in at least one block. So documents meet on equal blocks, size band by
size band, which finds every similar pair; what meets forms small clusters,
and inside these the pairs are verified: a wider bit sketch, whose Hamming
distance never exceeds the number of shingles in which two sets differ,
leaves few of them for an exact comparison.

Before all this, most sets leave: one that is similar to another shares nearly
all of its shingles, so a set with too many that no other set has can't have
a partner. That also keeps passages which many documents quote from tying
unrelated documents into one large cluster.

Copies with equal sets act as one. Quoted passages may still tie many small
clusters into a large one, which grows faster than the corpus: such a cluster
is parted again, by the rarest shingles of its sets. What stays large, a
cluster of many near copies, is cut into tiles of bounded size, and each pair
of tiles is a task of its own.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.arrays import SPACED, mixed, parts, release_memory, releasing, word_hashes
from visitlens.llm.components import components
from visitlens.session import broadcast_if_small, checkpointed

# Ratio of the sizes at the ends of a size band.
BAND = 1.5
# Bits of the sketch that verification compares first.
SKETCH_BITS = 1024
# Shingles and sets that one tile of a cluster may hold.
TILE_SHINGLES, TILE_SETS = 1_000_000, 2_000
# Shingles or block values that one task compares.
VALUES_PER_TASK = 2_000_000
# Shingles looked up for partners, as a multiple of those that a set with a
# similar one may have alone.
LOOKED_UP = 2.5


@dataclass(frozen=True)
class Likeness:
    """What counts as similar: words in a shingle, and the least Jaccard in percent."""

    shingle: int = 5
    percent: int = 80

    def bands(self) -> list[tuple[int, int, int, int]]:
        """(first size, next band's first size, most differences, spare blocks) of each band.

        A set of s shingles differs from a similar one, not smaller, in at most
        s * (1 - j) / j of them. Smaller sets than the first have no similar
        set but their equals.
        """
        rest = 100 - self.percent
        first, out = max(1, -(-self.percent // rest)), []
        while first < 1 << 40:
            above = max(first + 1, math.ceil(first * BAND))
            most = (above - 1) * rest // self.percent
            empty = (most + 1) * math.exp(-first / (most + 1))
            out.append((first, above, most, math.ceil(1 + empty + 4 * math.sqrt(empty))))
            first = above
        return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text that has words.

    Fewer words than a shingle has are one shingle.
    """
    for first, hashes, bounds in word_hashes(texts, SPACED):
        whole = max(0, len(hashes) - size + 1)
        joined = np.zeros(whole, dtype=np.uint64)
        for k in range(size if whole else 0):
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + whole]
        joined = mixed(joined)
        for i in range(len(bounds) - 1):
            start, end = int(bounds[i]), int(bounds[i + 1])
            if end - start >= size:
                yield first + i, np.unique(joined[start : end - size + 1])
            elif end > start:
                short = np.uint64(end - start)
                for h in hashes[start:end]:
                    short = mixed(np.array([short], dtype=np.uint64) + h)[0]
                yield first + i, np.array([short], dtype=np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set."""
    return int(np.sum(mixed(shingles + np.uint64(len(shingles))), dtype=np.uint64).astype(np.int64))


def block_values(shingles: np.ndarray, likeness: Likeness, bands: list[tuple[int, int, int, int]]) -> np.ndarray:
    """What a set shows of its blocks, for its own size band and, where a
    similar set may be that small, for the band below.

    There are spare blocks, so that similar sets agree in more than one. Sets
    agree in blocks that are empty in both, too, and these would bring
    unrelated sets together: they only show if there are more of them than
    spare blocks.
    """
    n, out = len(shingles), []
    partner = -(-n * likeness.percent // 100)
    k = bisect_right(bands, n, key=lambda band: band[0]) - 1
    while k >= 0 and bands[k][1] > partner:
        out.append(_band_values(shingles, k, bands[k][2], bands[k][3]))
        k -= 1
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _band_values(shingles: np.ndarray, band: int, most: int, spare: int) -> np.ndarray:
    blocks = most + 1 + spare
    block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    value, at = np.bitwise_xor.reduceat(mixed(shingles), starts), block[starts]
    if blocks - len(starts) > spare:
        empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), at)
        value, at = np.concatenate([value, np.zeros(len(empty), np.uint64)]), np.concatenate([at, empty])
    return mixed(value ^ mixed(at + np.uint64(band << 48)))


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, names = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for i, shingles in shingle_sets(batch.column(1), size):
            counts[i], names[i] = len(shingles), set_id(shingles)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(names, mask=counts == 0)], ["id", "n_shingles", "set_id"])


def _packed(values: np.ndarray, sets: np.ndarray, task: np.ndarray, tasks: int) -> list[tuple[int, bytes, bytes]]:
    """(task, values, sets) with the entries of each task as bytes."""
    order = np.argsort(task, kind="stable")
    cuts = np.searchsorted(task[order], np.arange(tasks + 1))
    values, sets = values[order], sets[order]
    return [(t, values[a:b].tobytes(), sets[a:b].tobytes()) for t, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)


def _looked_up(batches: Iterator[pa.RecordBatch], likeness: Likeness, tasks: int) -> Iterator[pa.RecordBatch]:
    """A part of each set's shingles, chosen by their hash and dealt by it.

    Two sets for each shingle and batch are enough to show that it is shared.
    """
    share = min(1.0, LOOKED_UP * (100 - likeness.percent) / 100)
    for batch in parts(batches):
        found: dict[int, np.ndarray] = {}
        for _, shingles in shingle_sets(batch.column(0), likeness.shingle):
            name = set_id(shingles)
            if name not in found:
                found[name] = shingles[(shingles & np.uint64(0xFFFF)) < share * 0x10000]
        if not found:
            continue
        sets = np.repeat(np.fromiter(found, np.int64, len(found)), [len(v) for v in found.values()])
        shingles = np.concatenate(list(found.values()))
        order = np.argsort(shingles, kind="stable")
        shingles, sets = shingles[order], sets[order]
        few = np.ones(len(shingles), bool)
        few[2:] = shingles[2:] != shingles[:-2]
        shingles, sets = shingles[few], sets[few]
        task = ((shingles >> np.uint64(16)) % np.uint64(tasks)).astype(np.int64)
        rows = _packed((shingles >> np.uint64(32)).astype(np.uint32), sets, task, tasks)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["task", "values", "sets"])


def _alone(table: pa.Table, tasks: int) -> pa.Table:
    """How many of its shingles each set shares with no other, dealt by set.

    Shingles are told apart by half of their hash; mistaking two for one only
    lets a set through that the verification then refuses.
    """
    values, sets = _unpacked(table, "values", np.uint32), _unpacked(table, "sets", np.int64)
    order = np.lexsort((sets, values))
    values, sets = values[order], sets[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (sets[1:] != sets[:-1])
    values, sets = values[new], sets[new]
    edge = np.ones(len(values) + 1, bool)
    edge[1:-1] = values[1:] != values[:-1]
    names, counts = np.unique(sets[edge[:-1] & edge[1:]], return_counts=True)
    rows = _packed(counts.astype(np.int64), names, names % tasks, tasks)
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["task", "values", "sets"])


def _summed(table: pa.Table) -> pa.Table:
    """Each set once, with the sum of its counts."""
    names, place = np.unique(_unpacked(table, "sets", np.int64), return_inverse=True)
    total = np.zeros(len(names), np.int64)
    np.add.at(total, place, _unpacked(table, "values", np.int64))
    return pa.table({"set_id": names, "alone": total})


def _meetings(values: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, the first set with each, and the other pairs (first, set)."""
    order = np.argsort(values, kind="stable")
    values, sets = values[order], sets[order]
    new = np.concatenate(([True], values[1:] != values[:-1])) if len(values) else np.zeros(0, bool)
    lead = sets[new][np.cumsum(new) - 1]
    pairs = np.stack([lead, sets], axis=1)[lead != sets]
    return values[new], sets[new], np.unique(pairs, axis=0)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and where each list starts and ends."""
    return column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()


def _blocks(batches: Iterator[pa.RecordBatch], likeness: Likeness, tasks: int) -> Iterator[pa.RecordBatch]:
    """The block values of each batch, dealt by value; sets that meet within the
    batch are joined at once, so that a value leaves it only once."""
    bands = likeness.bands()
    for batch in parts(batches):
        flat, cuts = _lists(batch.column("shingles"))
        found = [block_values(flat[a:b], likeness, bands) for a, b in zip(cuts, cuts[1:])]
        if not found:
            continue
        sets = np.repeat(batch.column("set_id").to_numpy(), [len(v) for v in found])
        values, sets, pairs = _meetings(np.concatenate(found), sets)
        task = (values % np.uint64(tasks)).astype(np.int64)
        rows = [(*row, pairs[row[0] :: tasks].tobytes()) for row in _packed(values, sets, task, tasks)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["task", "values", "sets", "pairs"])


def _joined(table: pa.Table) -> pa.Table:
    """Pairs of sets that share a block value, in a chain that connects them all."""
    _, _, pairs = _meetings(_unpacked(table, "values", np.uint64), _unpacked(table, "sets", np.int64))
    pairs = np.unique(np.concatenate([pairs, _unpacked(table, "pairs", np.int64).reshape(-1, 2)]), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _texts_to_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(set_id, shingles) of each text; leaves out those that aren't the set they stand for."""
    for batch in parts(batches):
        names = batch.column("set_id").to_numpy()
        found = [(names[i], x) for i, x in shingle_sets(batch.column("text"), size) if set_id(x) == names[i]]
        cuts = np.cumsum([0, *(len(x) for _, x in found)])
        flat = np.concatenate([x for _, x in found] or [np.zeros(0, np.uint64)]).view(np.int64)
        lists = pa.LargeListArray.from_arrays(pa.array(cuts, pa.int64()), pa.array(flat)).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), lists], ["set_id", "shingles"])


def similar_pairs(sets: list[np.ndarray], tiles: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of indices that connect all sets which similar pairs connect.

    With sets of two tiles, only pairs across them count.
    """
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, tiles = sizes[order], tiles[order]
    signs = np.empty((len(sets), SKETCH_BITS), dtype=np.float32)
    for row, i in enumerate(order):
        signs[row] = 1 - 2 * (np.bincount((sets[i].view(np.uint64) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1)
    parent, links = list(range(len(sets))), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    across = tiles.min() != tiles.max()
    for start in range(0, len(sets), 512):
        stop = min(start + 512, len(sets))
        low = int(np.searchsorted(sizes, -(-sizes[start] * percent // 100)))
        apart = (SKETCH_BITS - signs[start:stop] @ signs[low:stop].T) / 2
        both = sizes[start:stop, None] + sizes[None, low:stop]
        near = apart * (100 + percent) <= both * (100 - percent) + 0.5
        near &= np.arange(start, stop)[:, None] > np.arange(low, stop)[None, :]
        if across:
            near &= tiles[start:stop, None] != tiles[None, low:stop]
        rows, columns = np.nonzero(near)
        nearest = np.argsort(apart[rows, columns], kind="stable")
        for i, j in zip((rows[nearest] + start).tolist(), (columns[nearest] + low).tolist()):
            if (p := top(i)) != (q := top(j)):
                a, b = sets[order[i]], sets[order[j]]
                common = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * common >= percent * (len(a) + len(b) - common):
                    parent[p] = q
                    links.append((int(order[i]), int(order[j])))
    return links


def _verified(table: pa.Table, percent: int) -> pa.Table:
    """The links of each group of sets in `table`."""
    groups = table.column("pair").to_numpy()
    names, tiles = table.column("set_id").to_numpy(), table.column("tile").to_numpy()
    lists = table.column("shingles").combine_chunks()
    flat, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()
    order = np.argsort(groups, kind="stable")
    a, b = [], []
    for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        for i, j in similar_pairs([flat[cuts[r] : cuts[r + 1]] for r in rows], tiles[rows], percent):
            a.append(names[rows[i]])
            b.append(names[rows[j]])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _tiled(members: DataFrame) -> DataFrame:
    """Adds to each set (set_id, n, root) the number of tiles of its cluster."""
    tiles = F.ceil(F.greatest(F.sum("n") / TILE_SHINGLES, F.count("*") / TILE_SETS)).cast("int").alias("tiles")
    return members.join(members.groupBy("root").agg(tiles), "root").select("set_id", "n", "root", "tiles")


def rare_meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect the sets (set_id, shingles) which share one of their rarest shingles.

    With the shingles of all sets in one order, two similar sets lack so few
    of each other's that they share one among the first of both. With the
    rarest first, a passage that many texts quote connects none of them.
    """
    each = sets.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    known = each.join(each.groupBy("shingle").agg(F.count("*").alias("uses")), "shingle")
    # Equal ranks for the shingles of a set that comes twice.
    place = F.dense_rank().over(Window.partitionBy("set_id").orderBy("uses", "shingle"))
    first = known.withColumn("place", place).where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("uses") > 1))
    first = checkpointed(first.select("shingle", "set_id"), "rare-shingles")
    return first.join(first.groupBy("shingle").agg(F.min("set_id").alias("a")), "shingle").select("a", F.col("set_id").alias("b"))


def _released(step: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """The step on a group, which then releases the memory that it took."""

    def run(table: pa.Table) -> pa.Table:
        result = step(table)
        release_memory()
        return result

    return run


def _tasks(values: DataFrame, spark: SparkSession) -> int:
    """Tasks for as many values as the only row of `values` says."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), (values.first()[0] or 0) // VALUES_PER_TASK)


def duplicate_groups(docs: DataFrame, likeness: Likeness = Likeness(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, n_shingles and component_id.

    component_id is the smallest id that a document reaches through similar
    pairs, its own included. Texts without words (null, empty, white space)
    have no shingles and stay alone. Rows that repeat an id each get a row;
    rows with a null id share a group with their equals only.
    """
    spark = docs.sparkSession
    size, percent = likeness.shingle, likeness.percent
    key = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sets = checkpointed(texts.mapInArrow(lambda batches: releasing(_sets(batches, size)), f"id {key}, n_shingles long, set_id long"), "shingle-sets")
    tasks = _tasks(sets.agg(F.sum("n_shingles")), spark)
    alone = (
        texts.select("text")
        .mapInArrow(lambda batches: releasing(_looked_up(batches, likeness, tasks)), "task int, values binary, sets binary")
        .groupBy("task")
        .applyInArrow(_released(lambda table: _alone(table, tasks)), "task int, values binary, sets binary")
        .groupBy("task")
        .applyInArrow(_released(_summed), "set_id long, alone long")
    )
    distinct = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"))
    sociable = distinct.join(alone, "set_id", "left").where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n"))
    side, _ = broadcast_if_small(checkpointed(sociable.select("id", "set_id"), "sets-with-shared-shingles"))
    candidates = checkpointed(
        texts.join(side, "id").select("text", "set_id").mapInArrow(lambda batches: releasing(_texts_to_sets(batches, size)), "set_id long, shingles array<long>"), "candidate-sets"
    )
    block_tasks = _tasks(candidates.agg(F.sum(F.size("shingles"))), spark)
    met = (
        candidates.mapInArrow(lambda batches: releasing(_blocks(batches, likeness, block_tasks)), "task int, values binary, sets binary, pairs binary")
        .groupBy("task")
        .applyInArrow(_released(_joined), "a long, b long")
    )
    sizes = candidates.select("set_id", F.size("shingles").alias("n")).distinct()
    members = checkpointed(_tiled(sizes.join(components(met).withColumnRenamed("node", "set_id"), "set_id")), "clusters")
    large = checkpointed(members.where("tiles > 1").select("set_id"), "large-clusters")
    if not large.isEmpty():
        side, _ = broadcast_if_small(large)
        parts = components(rare_meetings(candidates.join(side, "set_id"), percent)).withColumnRenamed("node", "set_id")
        members = members.where("tiles = 1").unionByName(_tiled(sizes.join(parts, "set_id")))
    wanted = checkpointed(members.withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles").cast("int")), "cluster-members")
    packs = (wanted.agg(F.sum("n")).first()[0] or 0) // TILE_SHINGLES + 1
    side, _ = broadcast_if_small(wanted.drop("n"))
    found = candidates.join(side, "set_id")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    pair = F.xxhash64("root", F.least("tile", "other"), F.greatest("tile", "other"))
    links = (
        found.withColumn("other", other)
        .select("set_id", "tile", "shingles", pair.alias("pair"), F.when(F.col("tiles") == 1, F.pmod("pair", F.lit(packs))).otherwise(F.col("pair")).alias("task"))
        .groupBy("task")
        .applyInArrow(_released(lambda table: _verified(table, percent)), "a long, b long")
    )
    roots = components(links)
    placed = sets.join(roots, F.col("set_id") == F.col("node"), "left").select("id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    least = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("least"))
    return placed.join(least, "root", "left").select(F.col("id").alias(id_column), "n_shingles", F.coalesce("least", "id").alias("component_id"))
