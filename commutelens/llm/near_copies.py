"""Join documents whose sets of word shingles are nearly equal.

Every set is sketched: its shingles are dealt to a number of words by their hash,
and each flips the bits of its own hash in its word (XOR). A shingle that two
sets don't share changes one word, so the number of differing words is at most
the size of the symmetric difference. Sets of one size band that are similar
enough differ in few shingles; with more words than that, they agree on at least
one. Sets that share a word are therefore the only candidates. Words of very few
shingles are shared by chance and are left out; sets with a short sketch have
several, so that a similar pair shares one of the other words all the same, but
for a chance of less than one in a million.

Candidates are not written out as pairs. Sets that share a word form clusters,
and the exact shingle sets of a cluster are compared in blocks. At first each block
is compared on its own, and one set of each group that this finds goes on to meet
those of other blocks; so thousands of copies of one text are joined without
comparing them all. What then is still apart in a cluster is compared in full.
Equal sets are joined before all this and count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commutelens.llm.components import connected_components
from commutelens.llm.hash_filter import filter_of, filter_places, passes
from commutelens.llm.slices import in_slices
from commutelens.llm.word_hashes import MULTIPLIER, Words, byte_table, hash_words, mix

#: White space separates words.
TABLE = byte_table(b" \t\n\v\f\r")

#: Width of a size band: its largest set has about half as many again as its
#: smallest.
BAND = 1.5
LARGEST = 1 << 40
#: Words of a sketch with so few shingles are left out.
FEW = 3
#: Words that a set has at least, in as many sketches as it takes.
ENOUGH = 80

#: Sets and shingles of a cluster that are compared in one block.
BLOCK_SETS = 500
BLOCK_SHINGLES = 2_000_000

#: Bits of the filter of documents whose exact sets are needed, a power of two.
FILTER_BITS = 1 << 27

SETS = "doc_id bigint, n_shingles bigint, set_id bigint, words array<bigint>"
EDGES = "a bigint, b bigint"
MEMBERS = "doc_id bigint, set_id bigint, cluster bigint, n_shingles bigint, shingles binary"
BLOCKS = "set_id bigint, n_shingles bigint, shingles binary, block int"
#: Times that blocks are compared on their own; each leaves one set of each group.
MOST_TURNS = 4


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the bounds of the texts.

    A shingle is ``size`` words in a row; a text with fewer has one of all its
    words, and one without words has none."""
    counts = np.diff(words.bounds)
    hashes = np.append(words.hashes, np.zeros(size, np.uint64))
    owners = np.repeat(np.arange(len(counts)), np.maximum(np.minimum(counts, 1), counts - size + 1))
    firsts = np.cumsum(np.bincount(owners, minlength=len(counts))) - np.bincount(owners, minlength=len(counts))
    starts = np.arange(len(owners)) - firsts[owners] + words.bounds[owners]
    shingles = np.zeros(len(owners), np.uint64)
    for ahead in range(size):
        inside = starts + ahead < words.bounds[owners + 1]
        shingles = (shingles + np.where(inside, hashes[starts + ahead], np.uint64(0))) * np.uint64(MULTIPLIER)
    shingles = mix(shingles)
    # Sorted by text, then hash: texts follow each other already.
    bounds = np.searchsorted(owners, np.arange(len(counts) + 1))
    kept = []
    for a, b in zip(bounds, bounds[1:]):
        kept.append(np.unique(shingles[a:b]))
    sizes = np.array([len(x) for x in kept], np.int64)
    return np.concatenate([*kept, shingles[:0]]), np.append(0, np.cumsum(sizes))


@lru_cache(maxsize=4)
def bands(least: float) -> list[tuple[int, int, int]]:
    """Size bands: smallest and largest size, and how many shingles two sets up
    to that size may differ in when their similarity is ``least`` or more."""
    if least >= 1:
        return [(1, LARGEST, 0)]
    found, start = [], 1
    while start <= LARGEST:
        # In the first band, similar sets are equal.
        end = max(int(start * BAND), int((1 + least) / (1 - least) / 2 - 1e-9))
        found.append((start, end, int((1 - least) / (1 + least) * 2 * end + 1e-9)))
        start = end + 1
    return found


def sketch(shingles: np.ndarray, least: float) -> np.ndarray:
    """Keys of the sketch words of one set, for the bands in which it can meet
    similar sets: its own, and the next one if it is close to it."""
    keys = [np.empty(0, np.uint64)]
    size = len(shingles)
    for band, (start, end, differ) in enumerate(bands(least)):
        if start > size / least + 1e-9:
            break
        if size > end or not differ:
            continue
        count = differ + 1
        sketches = -(-ENOUGH // count)
        salts = mix(np.arange(1, sketches + 1, dtype=np.uint64) + np.uint64(band << 16))
        hashes = mix(shingles + salts[:, None])
        places = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        places = (places + np.arange(sketches, dtype=np.uint64)[:, None] * np.uint64(count)).ravel()
        order = np.argsort(places, kind="stable")
        sizes = np.bincount(places.astype(np.int64), minlength=count * sketches)
        sums = np.append(np.uint64(0), np.bitwise_xor.accumulate(mix(hashes.ravel()[order])))
        used = np.flatnonzero(sizes > min(FEW, start // count))
        ends = np.cumsum(sizes)[used]
        values = sums[ends] ^ sums[ends - sizes[used]]
        keys.append(mix(values + used.astype(np.uint64) * np.uint64(MULTIPLIER) + np.uint64(band)))
    return np.concatenate(keys)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.bitwise_xor.reduce(mix(shingles + np.uint64(1)), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _each_set(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for words in hash_words(texts, TABLE):
        shingles, bounds = shingle_sets(words, size)
        for a, b in zip(bounds, bounds[1:]):
            yield shingles[a:b]


def _sketch(batches: Iterator[pa.RecordBatch], size: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sizes, ids, words = [], [], []
        for shingles in _each_set(batch.column("text"), size):
            sizes.append(len(shingles))
            ids.append(_set_id(shingles) if len(shingles) else None)
            words.append(sketch(shingles, least).view(np.int64))
        offsets = np.append(0, np.cumsum([len(x) for x in words])).astype(np.int32)
        words = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*words, np.empty(0, np.int64)])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), words], ["doc_id", "n_shingles", "set_id", "words"])


def _to_first(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key, whether each is its key's first, and the id of
    that first row."""
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return first, ids[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(keys) else ids


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the sets of a slice that share a word, and pass on one set for each
    word. However many sets share it, a slice sends one row to the shuffle."""
    for batch in in_slices(batches):
        words = batch.column("words")
        ids = np.repeat(batch.column("set_id").to_numpy(zero_copy_only=False), words.value_lengths().to_numpy(zero_copy_only=False))
        keys = words.flatten().to_numpy()
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        first, firsts = _to_first(keys, ids)
        links = np.unique(np.stack([ids, firsts], axis=1)[~first & (ids != firsts)], axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(keys[first], links[:, 0])), pa.array(np.append(ids[first], links[:, 0])),
             pa.array(np.append(ids[first], links[:, 1]))],
            ["key", "a", "b"],
        )


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link all sets that share a word to its first one, from rows sorted by key."""
    key, leader = None, 0
    for batch in batches:
        keys, a, b = (batch.column(at).to_numpy() for at in range(3))
        if not len(keys):
            continue
        own = a == b
        keys, ids = keys[own], a[own]
        first, firsts = _to_first(keys, ids)
        if len(keys):
            if keys[0] == key:
                firsts = np.where(keys == key, leader, firsts)
            key, leader = keys[-1], firsts[-1]
        links = np.concatenate([np.stack([a, b], axis=1)[~own], np.stack([ids, firsts], axis=1)[ids != firsts]])
        links = np.unique(links, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _mark(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, bit = filter_places(batch.column("hash").to_numpy().view(np.uint64), bits)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bit.view(np.int64))], ["at", "bit"])


def _passing(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(passes(batch.column("hash").to_numpy().view(np.uint64), known.value))).drop_columns(["hash"])


def texts_of(texts: DataFrame, members: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The texts whose ``doc_id`` is in ``members``, and few others. So a join with
    ``members`` doesn't send all texts through the shuffle."""
    hashed = F.xxhash64("doc_id").alias("hash")
    marks = members.select(hashed).mapInArrow(partial(_mark, bits=bits), "at bigint, bit bigint")
    known = texts.sparkSession.sparkContext.broadcast(filter_of(marks, bits))
    return texts.select("*", hashed).mapInArrow(partial(_passing, known=known), "doc_id bigint, text string")


def _hashes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The shingle hashes of the texts whose set is the one asked for."""
    for batch in in_slices(batches):
        asked = batch.column("set_id").to_pylist()
        found = [x.tobytes() if _set_id(x) == y else None for x, y in zip(_each_set(batch.column("text"), size), asked)]
        yield batch.drop_columns(["text"]).append_column("shingles", pa.array(found, pa.binary()))


def exact_sets(texts: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``members`` (``doc_id``, ``set_id``, ``cluster``, ``n_shingles``) with the
    ``shingles`` of their texts."""
    # Merged even if there are few members: with a broadcast, the filter and the
    # hashing would be one stage, and each task would hold two Python workers.
    asked = texts_of(texts, members).join(members.hint("merge"), "doc_id").select("doc_id", "set_id", "cluster", "n_shingles", "text")
    return asked.mapInArrow(partial(_hashes, size=size), MEMBERS).where("shingles is not null")


def similar_sets(sets: list[np.ndarray], least: float) -> np.ndarray:
    """For each set, the first set that it is connected to by pairs whose
    similarity (shared of all shingles) is ``least`` or more."""
    sizes = np.array([len(x) for x in sets])
    groups = np.arange(len(sets))
    owners = np.repeat(groups, sizes)
    _, tokens, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[tokens] > 1
    owners, tokens = owners[shared], tokens[shared]
    holders = owners[np.argsort(tokens, kind="stable")]
    counts = np.bincount(tokens, minlength=len(uses))
    starts = np.cumsum(counts) - counts
    bounds = np.searchsorted(owners, np.arange(len(sets) + 1))
    for at in range(len(sets)):
        if (groups == groups[at]).all():
            # Everything is connected already.
            break
        own = tokens[bounds[at] : bounds[at + 1]]
        lengths = counts[own]
        places = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        both = np.bincount(holders[places], minlength=len(sets))
        linked = both >= least * (sizes[at] + sizes - both) - 1e-9
        linked[at] = True
        near = np.unique(groups[linked])
        if len(near) > 1:
            groups[np.isin(groups, near)] = near[0]
    return groups


def _compare(table: pa.Table, least: float) -> pa.Table:
    ids = table.column("set_id").to_numpy()
    _, once = np.unique(ids, return_index=True)
    shingles = table.column("shingles").to_pylist()
    groups = similar_sets([np.frombuffer(shingles[at], np.uint64) for at in once], least)
    ids = ids[once]
    linked = groups != np.arange(len(groups))
    return pa.table({"a": ids[linked], "b": ids[groups[linked]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _several_blocks(members: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose members take several blocks, and how many ``blocks``. They are
    few, since each has more members or shingles than one block holds."""
    count = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    return members.groupBy(*keys).agg(count.alias("blocks")).where("blocks > 1")


def _in_blocks(members: DataFrame, keys: list[str]) -> DataFrame:
    """Members with the number of their ``block`` among those with equal keys."""
    several = _several_blocks(members, keys)
    same = reduce(Column.__and__, [members[key].eqNullSafe(several[key]) for key in keys])
    # Broadcast, so that numbering doesn't send all shingles through the shuffle.
    numbered = members.join(F.broadcast(several), same, "left").select(members["*"], "blocks")
    return numbered.withColumn("block", F.coalesce(F.pmod(F.xxhash64("set_id"), "blocks"), F.lit(0)).cast("int")).drop("blocks")


def _compare_blocks(blocks: DataFrame, keys: list[str], least: float) -> DataFrame:
    return blocks.select(*keys, "set_id", "shingles").groupBy(*keys).applyInArrow(lambda block: _compare(block, least), EDGES)


def _linked_members(members: DataFrame, folder: str, least: float) -> DataFrame:
    """Connect the sets of each cluster that are similar enough, directly or by
    others; returns ``node`` and ``component`` of those connected to any."""
    spark = members.sparkSession
    left = members
    for turn in range(MOST_TURNS):
        # Each block on its own; then one set of each group stands for it.
        blocks = _in_blocks(left, ["cluster"])
        _compare_blocks(blocks, ["cluster", "block"], least).write.parquet(f"{folder}/turn-{turn}")
        found = spark.read.schema(EDGES).parquet(f"{folder}/turn-{turn}")
        links = links.union(found) if turn else found
        groups = connected_components(links, f"{folder}/groups-{turn}")
        if not turn:
            # Clusters of one block have been compared in full.
            members = members.join(F.broadcast(_several_blocks(members, ["cluster"])), "cluster", "left_semi")
            if not members.limit(1).count():
                return groups
        if not blocks.where("block > 0").limit(1).count() or not found.limit(1).count():
            break
        left = members.join(groups.select(F.col("node").alias("set_id")), "set_id", "left_anti")

    # Clusters of several blocks that are still apart. A large group has blocks of
    # its own, which need not meet each other.
    named = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))
    sizes = named.groupBy("cluster", "group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    several = (F.sum("n") > BLOCK_SETS) | (F.sum("shingles") > BLOCK_SHINGLES)
    apart = sizes.groupBy("cluster").agg(((F.count("*") > 1) & several).alias("apart")).where("apart")
    large = sizes.where(F.col("n") >= BLOCK_SETS).select("cluster", "group", F.col("group").alias("owner"))
    open_sets = named.join(apart.select("cluster"), "cluster", "left_semi").join(large, ["cluster", "group"], "left")
    _in_blocks(open_sets.select("cluster", "owner", "set_id", "n_shingles", "shingles"), ["cluster", "owner"]).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(f"cluster bigint, owner bigint, {BLOCKS}").parquet(f"{folder}/blocks")
    numbers = blocks.select("cluster", "owner", "block").distinct()
    one, two = numbers.alias("one"), numbers.alias("two")
    order = [F.struct(F.col(f"{side}.owner"), F.col(f"{side}.block")) for side in ("one", "two")]
    meet = (F.col("one.cluster") == F.col("two.cluster")) & (order[0] <= order[1]) & ~F.coalesce(F.col("one.owner") == F.col("two.owner"), F.lit(False))
    pairs = one.join(two, meet).select(F.col("one.cluster").alias("cluster"), order[0].alias("x"), order[1].alias("y"))
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("x", "y"))).alias("own"))
    own = (blocks.cluster == sides.cluster) & blocks.owner.eqNullSafe(sides.own.owner) & (blocks.block == sides.own.block)
    met = blocks.join(sides, own).select(sides.cluster, "x", "y", "set_id", "shingles")
    _compare_blocks(met, ["cluster", "x", "y"], least).write.parquet(f"{folder}/rest")
    return connected_components(links.union(spark.read.schema(EDGES).parquet(f"{folder}/rest")), f"{folder}/all")


def near_copies(docs: DataFrame, folder: str, size: int = 5, least: float = 0.8) -> DataFrame:
    """Every document with its component of near copies.

    Two documents are linked if their distinct shingles of ``size`` words have a
    similarity (shared of all) of ``least`` or more. A-Z count as a-z. Null texts
    and texts without words are linked with nothing. A text that only documents
    without an id have is linked with equal texts alone.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to. Intermediate tables are written below the new folder
    ``folder``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    texts.mapInArrow(partial(_sketch, size=size, least=least), SETS).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(SETS).parquet(f"{folder}/sets")

    words = sets.where("set_id is not null").select("set_id", "words").mapInArrow(_combine, "key bigint, a bigint, b bigint")
    candidates = words.repartition("key").sortWithinPartitions("key", "a").mapInArrow(_link, EDGES)
    clusters = connected_components(candidates, f"{folder}/candidates")
    clusters = clusters.union(clusters.select("component", "component").distinct())

    distinct = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"))
    members = distinct.join(clusters.withColumnRenamed("node", "set_id").withColumnRenamed("component", "cluster"), "set_id")
    members.write.parquet(f"{folder}/asked")
    members = spark.read.schema(members.schema).parquet(f"{folder}/asked")
    exact_sets(texts, members, size).write.parquet(f"{folder}/members")
    members = spark.read.schema(MEMBERS).parquet(f"{folder}/members")
    linked = _linked_members(members, f"{folder}/links", least).withColumnRenamed("node", "set_id")

    named = distinct.join(linked, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    return sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
