"""Find phrases whose words occur together more often than their parts suggest.

Phrases grow word by word, as relations of sorted occurrences. Such a relation
has, for every text, its words and the places where a phrase may start. Joining
it with itself on adjacent places of a piece of text gives the phrases that are
one word longer; they are grouped and counted, and the frequent ones decide which
places remain before the next word is added. The first relation takes more room than
the texts and is quickly made, so it is made again for each use, not written. Both sides of that join are in the
order of places, so it is one pass over them (a merge join).

Most phrases are rare, and sending each of them to be counted would take more room
than the texts. So phrases are first counted by 32 bits of their hash, which pack
into about two bytes each. A filter of fixed size knows the hashes that are frequent.
It may let rare phrases pass, which the exact count then leaves out; no frequent one
is lost. For the exact count a task sends each phrase once, together with all others
whose hashes are in the same range. Single words are counted in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commutelens.llm.hash_filter import filter_of, filter_places, passes
from commutelens.llm.word_hashes import MULTIPLIER, byte_table, hash_words, mix

#: Characters that end a piece of text; phrases stay inside one.
ENDS = b".,;:!?\n\v\f\r"
#: One of them stands for all, as a word of its own.
END = b"."
PLAIN = bytes.maketrans(ENDS, END * len(ENDS))
TABLE = byte_table(b" \t")

#: Bits of the filter of frequent phrases, a power of two. It takes an eighth as
#: many bytes, whatever the corpus. About an eighth as many phrases fit well.
FILTER_BITS = 1 << 27

#: Phrases are first counted by the last 32 bits of their hash. Hashes that share
#: the bits above these form a range, which one task adds up.
RANGE_BITS = 23

#: Phrases whose hashes share this many first bits are counted exactly by one task.
COUNTED_BITS = 8

#: Phrases held at a time while they are counted exactly.
MOST_PHRASES = 500_000

#: Hashes held at a time while they are counted.
MOST_HELD = 4_000_000

#: Bytes of text, or words, worked on together; a longer text is taken whole.
SLICE = 400_000

#: Parts into which a language's phrases are dealt before the best are chosen.
PARTS = 64

OCCURRENCES = "lang string, words array<bigint>, open array<boolean>"
WORDS = "hash bigint, word string"
PHRASES = "lang string, phrase array<bigint>, a bigint"
COUNTS = "range bigint, langs array<string>, owners array<bigint>, phrases array<bigint>, counts array<bigint>"


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches in parts of bounded size, by the length of the values of a column."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.binary_length(values) if pa.types.is_string(values.type) else pc.list_value_length(values)
        parts = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(edges, edges[1:]))


def _hash(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first text's place, word hashes and bounds of the next texts; the hash of
    an end is 0."""
    end = next(hash_words(pa.array([END], pa.large_string()), TABLE)).hashes[0]
    for row, hashes, bounds in hash_words(pa.array(texts, pa.large_string()), TABLE):
        yield row, np.where(hashes == end, np.uint64(0), hashes).view(np.int64), bounds


def _spaced(texts: pa.Array) -> list[bytes]:
    """Texts with every end between spaces, and one more after the text."""
    return [((text or b"") + END).translate(PLAIN).replace(END, b" " + END + b" ") for text in texts.cast(pa.binary()).to_pylist()]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text as its word hashes, with a 0 between pieces and at the end."""
    for batch in _slices(batches, "text"):
        for row, words, bounds in _hash(_spaced(batch.column("text"))):
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x)) for x in (words, words != 0)]
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(row, len(bounds) - 1), *lists], ["lang", "words", "open"])


def _relation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A relation of occurrences in parts of bounded size; of texts, the first one."""
    for batch in batches:
        yield from _slices([batch], "words") if "words" in batch.schema.names else _read([batch])


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of a task's texts by language."""
    counts: dict[str, int] = {}
    for batch in _slices(batches, "text"):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            counts[lang] = counts.get(lang, 0) + len((text or b"").translate(PLAIN).replace(END, b" ").split())
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["lang", "n"])


def _spell(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    """The words of a task that pass a filter, each with its hash; one row for each
    range of hashes."""
    def rows(spelled: dict[int, bytes]) -> pa.RecordBatch:
        hashes = np.sort(np.fromiter(spelled, np.int64, len(spelled)))
        ranges, first = np.unique(hashes >> (64 - COUNTED_BITS), return_index=True)
        bounds = pa.array(np.append(first, len(hashes)), pa.int32())
        names = pa.array([spelled[x] for x in hashes.tolist()], pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(ranges), pa.ListArray.from_arrays(bounds, pa.array(hashes)), pa.ListArray.from_arrays(bounds, names)], ["range", "hashes", "names"])

    spelled: dict[int, bytes] = {}
    for batch in _slices(batches, "text"):
        texts = _spaced(batch.column("text"))
        for row, words, bounds in _hash(texts):
            hashes, first = np.unique(words, return_index=True)
            passed = passes(phrase_hashes(hashes, np.arange(len(hashes)), 1), known.value) & (hashes != 0)
            at, parts = -1, []
            for place in np.sort(first[passed]).tolist():
                if (word := int(words[place])) not in spelled:
                    if place >= bounds[at + 1]:
                        at = int(np.searchsorted(bounds, place, "right")) - 1
                        parts = texts[row + at].lower().split()
                    spelled[word] = parts[place - bounds[at]]
        if len(spelled) > MOST_PHRASES:
            yield rows(spelled)
            spelled = {}
    yield rows(spelled)


def _spelled_once(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spelled: dict[int, str] = {}
    for batch in batches:
        spelled.update(zip(batch.column("hashes").flatten().to_pylist(), batch.column("names").flatten().to_pylist()))
    yield pa.RecordBatch.from_arrays([pa.array(spelled.keys(), pa.int64()), pa.array(spelled.values(), pa.string())], ["hash", "word"])


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, which places are open, and the bounds of texts."""
    words, places = batch.column("words"), batch.column("open")
    bounds = np.append(0, np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False)))
    return words.flatten().to_numpy(), places.flatten().to_numpy(zero_copy_only=False).astype(bool), bounds


def phrase_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on."""
    hashes = np.zeros(len(starts), np.uint64)
    for ahead in range(size):
        hashes = mix(hashes * np.uint64(MULTIPLIER) + words[starts + ahead].view(np.uint64))
    return hashes


def _pack(numbers: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending numbers and their counts, byte by byte of all steps and counts:
    most of these bytes are 0, which Spark's own compression makes small."""
    return np.stack([np.diff(numbers, prepend=0), counts]).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(2, -1).astype(np.int64)
    return np.cumsum(steps), counts


def _add_up(numbers: np.ndarray, counts: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct numbers, ascending, with the sum of their counts; of other arrays,
    what stands beside the first of equal numbers."""
    order = np.argsort(numbers, kind="stable")
    numbers, counts = numbers[order], counts[order]
    first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)])
    return numbers[first], np.add.reduceat(counts, first) if len(first) else counts, *(x[order[first]] for x in others)


def _tally(batches: Iterator[pa.RecordBatch], size: int, least: int) -> Iterator[pa.RecordBatch]:
    """The last 32 bits of all phrase hashes, counted, one row for each range.
    Counts end at ``least``; more doesn't matter."""
    def rows(hashes: list[np.ndarray]) -> pa.RecordBatch:
        numbers, counts = np.unique(np.concatenate(hashes), return_counts=True)
        numbers, counts = numbers.astype(np.int64), np.minimum(counts, least)
        ranges, first = np.unique(numbers >> RANGE_BITS, return_index=True)
        packed = [_pack(numbers[start:end] & ((1 << RANGE_BITS) - 1), counts[start:end]) for start, end in zip(first, [*first[1:], len(numbers)])]
        return pa.RecordBatch.from_arrays([pa.array(ranges), pa.array(packed, pa.binary())], ["range", "packed"])

    held: list[np.ndarray] = []
    for batch in _relation(batches):
        words, places, _ = _flat(batch)
        held.append(phrase_hashes(words, np.flatnonzero(places), size).astype(np.uint32))
        if sum(map(len, held)) > MOST_HELD:
            yield rows(held)
            held = []
    if held:
        yield rows(held)


def candidate_filter(occurrences: DataFrame, size: int, least: int, bits: int) -> np.ndarray:
    """A filter of ``bits`` bits that every phrase of ``size`` words passes that
    occurs ``least`` times or more, and few others."""
    def frequent(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting, held = [], 0
        for batch in batches:
            for packed in batch.column("packed"):
                waiting.append(_unpack(packed.as_py()))
                held += len(waiting[-1][0])
                # Adding up only when as much again has come keeps this linear.
                if held > max(MOST_HELD // 8, len(numbers)):
                    numbers, counts = _add_up(*map(np.concatenate, zip((numbers, counts), *waiting)))
                    waiting, held = [], 0
        numbers, counts = _add_up(*map(np.concatenate, zip((numbers, counts), *waiting)))
        numbers = numbers[counts >= least] + (key[0].as_py() << RANGE_BITS)
        at, bit = filter_places(numbers.astype(np.uint64), bits)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bit.view(np.int64))], ["at", "bit"])

    tallies = occurrences.mapInArrow(partial(_tally, size=size, least=least), "range bigint, packed binary")
    return filter_of(tallies.groupBy("range").applyInArrow(frequent, "at bigint, bit bigint"), bits)


class _Counter:
    """Phrases of ``size`` words by language, with the sum of their counts."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.langs: dict[str, int] = {}
        self.counted = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, size), np.int64)
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.held = 0

    def add(self, langs: list[str], owners: np.ndarray, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add phrases, one a row; ``owners`` are places in ``langs``."""
        salts = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs], np.uint64)
        codes = np.array([self.langs.setdefault(lang, len(self.langs)) for lang in langs], np.int64)
        keys = mix(phrase_hashes(phrases.ravel(), np.arange(len(phrases)) * self.size, self.size) + salts[owners])
        self.waiting.append(_add_up(keys, counts, codes[owners], phrases))
        self.held += len(self.waiting[-1][0])
        # Adding up only when as much again has come keeps this linear.
        if self.held > max(MOST_PHRASES // 4, len(self.counted[0])):
            self.add_up()

    def add_up(self) -> int:
        """Add up what has come; returns the number of distinct phrases."""
        self.counted = _add_up(*map(np.concatenate, zip(self.counted, *self.waiting)))
        self.waiting, self.held = [], 0
        return len(self.counted[0])


def _count(batches: Iterator[pa.RecordBatch], size: int, known) -> Iterator[pa.RecordBatch]:
    """The phrases of a task that pass a filter, by language, each with its count;
    one row for each range of hashes."""
    def rows(counter: _Counter) -> pa.RecordBatch:
        counter.add_up()
        keys, counts, owners, phrases = counter.counted
        ranges, first = np.unique(keys >> np.uint64(64 - COUNTED_BITS), return_index=True)
        bounds = np.append(first, len(keys)).astype(np.int32)
        names = pa.array([list(counter.langs)] * len(ranges), pa.list_(pa.string()))
        lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(x)) for edges, x in ((bounds, owners), (bounds * size, phrases.ravel()), (bounds, counts))]
        return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int64)), names, *lists], ["range", "langs", "owners", "phrases", "counts"])

    counter = _Counter(size)
    for batch in _relation(batches):
        words, places, bounds = _flat(batch)
        starts = np.flatnonzero(places)
        starts = starts[passes(phrase_hashes(words, starts, size), known.value)]
        langs = batch.column("lang").dictionary_encode()
        owners = langs.indices.to_numpy()[np.searchsorted(bounds, starts, "right") - 1]
        counter.add(langs.dictionary.to_pylist(), owners, words[starts[:, None] + np.arange(size)], np.ones(len(starts), np.int64))
        if len(counter.counted[0]) > MOST_PHRASES:
            yield rows(counter)
            counter = _Counter(size)
    yield rows(counter)


def count_phrases(occurrences: DataFrame, size: int, least: int, known) -> DataFrame:
    """The phrases of ``size`` words that occur ``least`` times or more in a language,
    of those that pass the filter ``known``."""
    def frequent(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(size)
        for batch in batches:
            for langs, *lists in zip(*(batch.column(name) for name in ("langs", "owners", "phrases", "counts"))):
                owners, phrases, counts = (x.values.to_numpy() for x in lists)
                counter.add(langs.as_py(), owners, phrases.reshape(-1, size), counts)
        counter.add_up()
        _, counts, owners, phrases = counter.counted
        kept = counts >= least
        langs = pa.array(list(counter.langs), pa.string()).take(pa.array(owners[kept]))
        bounds = pa.array(np.arange(kept.sum() + 1, dtype=np.int32) * size)
        yield pa.RecordBatch.from_arrays([langs, pa.ListArray.from_arrays(bounds, pa.array(phrases[kept].ravel())), pa.array(counts[kept])], ["lang", "phrase", "a"])

    counts = occurrences.mapInArrow(partial(_count, size=size, known=known), COUNTS)
    return counts.groupBy("range").applyInArrow(frequent, PHRASES)


def _extend(batches: Iterator[pa.RecordBatch], size: int, known) -> Iterator[pa.RecordBatch]:
    """Keep the places of frequent phrases of ``size`` words, and join those next
    to each other: phrases one word longer. Words of none are cut out."""
    for batch in _relation(batches):
        words, places, bounds = _flat(batch)
        starts = np.flatnonzero(places)
        starts = starts[passes(phrase_hashes(words, starts, size), known.value)]
        starts = starts[:-1][np.diff(starts) == 1]
        # A place whose last word is the end of a piece was never open.
        places = np.zeros(len(words) + 1, bool)
        places[starts] = True
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + size + 1, -1)
        used = np.cumsum(edges[:-1]) > 0
        words = np.where(used, words, 0)
        # One gap between used words is enough to keep them apart.
        kept = used | np.append(False, used[:-1])
        counts = np.append(0, np.cumsum(kept))[bounds].astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(counts), pa.array(part[kept])) for part in (words, places[:-1])]
        batch = pa.RecordBatch.from_arrays([batch.column("lang"), *lists], ["lang", "words", "open"])
        yield batch.filter(pa.array(np.diff(counts) > 0))


def frequent_phrases(
    docs: DataFrame, folder: str, longest: int = 5, least: int = 100, filter_bits: int = FILTER_BITS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in
    a language, the words they consist of, and the number of words of each language.

    The first table has ``lang``, ``phrase`` (array of word hashes), ``size`` and
    ``a``, the number of occurrences; the second ``hash`` and ``word``, the third
    ``lang`` and ``n``. Relations are written below the new folder ``folder``."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    texts.mapInArrow(_number, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/totals")

    occurrences, known = texts, None
    for size in range(1, longest + 1):
        if size > 1:
            occurrences.mapInArrow(partial(_extend, size=size - 1, known=known), OCCURRENCES).write.parquet(f"{folder}/occurrences-{size}")
            known.unpersist()
            occurrences = spark.read.schema(OCCURRENCES).parquet(f"{folder}/occurrences-{size}")
        known = spark.sparkContext.broadcast(candidate_filter(occurrences, size, least, filter_bits))
        count_phrases(occurrences, size, least, known).write.parquet(f"{folder}/size={size}")
        if size == 1:
            words = texts.select("text").mapInArrow(partial(_spell, known=known), "range bigint, hashes array<bigint>, names array<string>")
            words.groupBy("range").applyInArrow(_spelled_once, WORDS).write.parquet(f"{folder}/words")
    known.unpersist()
    tables = [spark.read.schema(PHRASES).parquet(f"{folder}/size={size}") for size in range(1, longest + 1)]
    totals = spark.read.schema("lang string, n bigint").parquet(f"{folder}/totals")
    words = spark.read.schema(WORDS).parquet(f"{folder}/words")
    return reduce(DataFrame.union, tables).withColumn("size", F.size("phrase")), words, totals


def _best(phrases: DataFrame, most: int, order: list[Column]) -> DataFrame:
    """The first ``most`` phrases of each language, numbered from 1."""
    # No task gets all phrases of a language: the best of each part come first.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    parts = phrases.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = parts.where(F.col("rank") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).withColumn("rank", F.col("rank").cast("bigint"))


def collocations(
    docs: DataFrame, folder: str, longest: int = 5, least: int = 100, most: int = 2000, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """The phrases of each language that hold together best.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). Pieces of text end at
    punctuation and line ends, words at spaces and tabs; A-Z count as a-z. Phrases
    have 2 to ``longest`` words and occur ``least`` times or more. Cut in two parts
    that occur ``l`` and ``r`` times, a phrase scores ``1000 * a * n / (l * r)``,
    rounded down, where ``n`` is the number of words of the language; the lowest
    score of all cuts counts, and the first such cut. A phrase is left out if a
    longer one that holds it is as frequent.

    Returns ``lang``, ``rank`` from 1 to ``most`` by score, occurrences and phrase,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Null and empty texts hold
    no phrase. Relations are written below the new folder ``folder``.
    """
    spark = docs.sparkSession
    found, words, totals = frequent_phrases(docs, folder, longest, least, filter_bits)

    # Any longer phrase with as many occurrences has one that is one word longer.
    longer = found.where("size > 2").select("lang", "a", F.explode(F.array(
        F.slice("phrase", F.lit(1), F.col("size") - 1), F.slice("phrase", F.lit(2), F.col("size") - 1)
    )).alias("phrase")).distinct()
    phrases = found.where("size > 1").join(longer, ["lang", "phrase", "a"], "left_anti")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.slice("phrase", F.lit(1), F.col("cut"))).withColumn("right", F.slice("phrase", F.col("cut") + 1, F.col("size") - F.col("cut")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alnr"}
    cuts = cuts.join(F.broadcast(totals) if totals.count() < 10_000 else totals, "lang").withColumns(exact)
    cuts = cuts.withColumn("score", F.expr("(1000 * a * n) div (l * r)"))
    best = F.min(F.struct("score", "cut", "l", "r", "n")).alias("best")
    scored = cuts.groupBy("lang", "phrase", "a").agg(best).select("lang", "phrase", "a", "best.*")
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{folder}/scored")

    spelled = scored.select("lang", "phrase", F.posexplode("phrase").alias("at", "hash")).join(words, "hash")
    spelled = spelled.groupBy("lang", "phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.select("lang", "phrase", F.array_join("words.word", " ").alias("text"))
    scored = scored.join(spelled, ["lang", "phrase"]).drop("phrase").withColumnRenamed("text", "phrase")
    ranked = _best(scored, most, [F.desc("score"), F.desc("a"), F.asc("phrase")])
    return ranked.select("lang", "rank", "phrase", *(F.col(name).cast("bigint") for name in ("a", "l", "r", "n", "score")))
