"""Mining phrases whose words stand together more often than apart, with an FM-index per shard of the corpus.

1. Texts are dealt into shards of bounded size. A shard's words become numbers, one per language and
   word, and its sequence of numbers is stored as a Burrows-Wheeler transform (:class:`WordIndex`).
   As no phrase is longer than ``LONGEST`` words, places are sorted by that many words and no further.
2. In the index, all places of a phrase are neighbours. Each phrase is extended by a word on both sides at
   once: a phrase of k + 1 words is an interval whose first k and last k words are intervals of k.
3. A phrase can only be frequent if its parts are. So the counts of single words and pairs are
   summed over all shards first, by hash. Every shard then gets back which of its own are frequent, and the same is done for
   the phrases of three words made of frequent pairs. Only what is left, and the four-word phrases made of it, is reported as
   text. The sums over all shards are exact.

Every step reads stored indexes, so a lost task is repeated with the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.storage import checkpointed
from taxilake.sources.shared_files import open_storage, qualified

#: Most words of a phrase.
LONGEST = 4
#: Text in a shard. A longer text is divided where a phrase ends anyway.
SHARD_BYTES = 8 << 20
#: Bits of the hashes by which words, pairs and triples are counted first: few enough to send, and too many for chance to matter.
HASH_BITS = 40
CATALOGUE = "shard bigint, file string, lang string, words bigint"
#: Words of the corpus whose phrases one task adds up at a time.
BUCKET_WORDS = 4_000_000
COUNTED = "bucket int, shard bigint, size int, hashes binary, counts binary"
#: A bit for each hash that a shard had sent, set if it is frequent.
FREQUENT = "shard bigint, size int, bucket int, marks binary"
MARKED = pa.schema([("shard", pa.int64()), ("size", pa.int32()), ("bucket", pa.int32()), ("marks", pa.binary())])

# What a byte does: belongs to a word, divides words, or ends a phrase.
_WORD, _BLANK, _STOP = 0, 1, 2
_ROLE = np.zeros(256, np.uint8)
_ROLE[list(b" \t")] = _BLANK
_ROLE[list(b".,;:!?\n\x0b\x0c\r")] = _STOP
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """The words of a text in lower case: each one's place in a list of distinct words, from 1, with 0 after each phrase; and that list."""
    data = np.frombuffer(text, np.uint8)
    role = _ROLE[data]
    inside = role == _WORD
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    letters = pa.py_buffer(_LOWER[data[inside]])
    coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
    part = np.searchsorted(np.flatnonzero(role == _STOP), starts)
    before = np.cumsum(np.diff(part, prepend=part[:1]) > 0)
    numbers = np.zeros(len(starts) + (int(before[-1]) + 1 if len(starts) else 0), np.int32)
    numbers[np.arange(len(starts)) + before] = coded.indices.to_numpy() + 1
    return numbers, coded.dictionary


class WordIndex:
    """The places of a sequence of word numbers, sorted by the words that follow.

    ``before`` is the number of the word before each place (the transform), ``words`` and ``langs`` say what the
    numbers from 1 stand for. Number 0 ends a phrase.
    """

    def __init__(self, before: np.ndarray, words: pa.Array, langs: pa.Array):
        self.before, self.words, self.langs = before, words, langs
        #: Where the same text stands without its first word.
        self.onward = np.argsort(before, kind="stable")
        self.first = before[self.onward]

    @classmethod
    def build(cls, texts: dict[str, bytes]) -> WordIndex:
        """The index of one text for each language."""
        numbers, words, langs, known = [np.zeros(1, np.int32)], [], [], 0
        for lang, text in texts.items():
            coded, distinct = split_words(text)
            numbers.append(np.where(coded > 0, coded + known, 0).astype(np.int32))
            words.append(distinct)
            langs.append(pa.repeat(pa.scalar(lang), len(distinct)))
            known += len(distinct)
        sequence = np.concatenate(numbers)
        order = np.lexsort([np.roll(sequence, -k) for k in reversed(range(LONGEST))])
        return cls(sequence[order - 1], pa.concat_arrays(words), pa.concat_arrays(langs))

    def save(self, storage, path: str) -> None:
        with storage.open_output_stream(path, compression=None) as stream:
            with pq.ParquetWriter(stream, pa.schema([("before", pa.list_(pa.int32())), ("words", pa.list_(pa.binary())), ("langs", pa.list_(pa.string()))]), compression="zstd") as writer:
                writer.write_table(pa.table([_one(pa.array(self.before)), _one(self.words), _one(self.langs)], writer.schema))

    @classmethod
    def load(cls, storage, path: str) -> WordIndex:
        with storage.open_input_file(path) as stream:
            before, words, langs = (c.combine_chunks().values for c in pq.read_table(stream).columns)
        return cls(before.to_numpy(), words, langs)

    def single(self) -> np.ndarray:
        """The interval of one word that each place lies in, numbered from 1; 0 for the end of a phrase."""
        return np.where(self.first > 0, np.cumsum(np.diff(self.first, prepend=0) > 0), 0)

    def extend(self, intervals: np.ndarray, kept: np.ndarray | None = None) -> np.ndarray:
        """The intervals one word longer, of those whose first and last words lie in ``kept`` ones."""
        start, rest = intervals, intervals[self.onward]
        alive = (start > 0) & (rest > 0) if kept is None else kept[start] & kept[rest]
        new = alive & ((np.diff(start, prepend=-1) != 0) | (np.diff(rest, prepend=-1) != 0))
        return np.where(alive, np.cumsum(new), 0)

    def phrases(self, intervals: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The words of each interval, an array for each position, and how often the phrase occurs."""
        place = np.flatnonzero((intervals > 0) & (np.diff(intervals, prepend=0) != 0))  # the first of each interval
        columns = []
        for _ in range(size):
            columns.append(self.first[place])
            place = self.onward[place]
        return columns, np.bincount(intervals, minlength=1)[1:]

    def hashes(self) -> np.ndarray:
        """A hash of each numbered word and its language."""
        digest = xxhash.xxh3_64_intdigest
        seeds = {lang: digest(lang) for lang in self.langs.unique().to_pylist()}
        pairs = zip(self.langs.to_pylist(), self.words.to_pylist())
        return np.array([0, *(digest(word, seeds[lang]) for lang, word in pairs)], np.uint64) >> np.uint64(64 - HASH_BITS)


def _one(values: pa.Array) -> pa.Array:
    """An array that holds ``values`` as its only element."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _joined(hashes: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """A hash of each phrase, given the hash of every word and the words by position."""
    mixed = hashes[words[0]]
    for following in words[1:]:
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[following]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - HASH_BITS)
    return mixed


def _divided(text: bytes, size: int) -> Iterator[bytes]:
    """``text`` in parts of about ``size``, cut only at line ends or stops."""
    at = 0
    while len(text) - at > size:
        ends = [end for stop in (b"\n", b".", b",") if (end := text.find(stop, at + size)) >= 0]
        if not ends:
            break
        yield text[at : min(ends)]
        at = min(ends)
    yield text[at:]


def index_texts(documents: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Store the indexes of all texts (lang, text) in ``folder``; return their catalogue, with the words of each language."""
    spark = documents.sparkSession
    target = qualified(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(target)
        storage.create_dir(root, recursive=True)
        done, size, texts = 0, 0, {}

        def store() -> pa.RecordBatch:
            index, name = WordIndex.build({lang: b"\n".join(parts) for lang, parts in texts.items()}), f"{uuid.uuid4().hex}.index"
            index.save(storage, f"{root}/{name}")
            counts = np.bincount(index.before, minlength=len(index.words) + 1)[1:]
            sums = pa.table([index.langs, pa.array(counts)], ["lang", "words"]).group_by("lang").aggregate([("words", "sum")])
            number = TaskContext.get().partitionId() * 100_000 + done
            return pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(number, pa.int64()), len(sums)), pa.repeat(pa.scalar(name), len(sums)), sums["lang"].combine_chunks(), sums["words_sum"].combine_chunks()],
                ["shard", "file", "lang", "words"],
            )

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in _divided(text.as_py(), shard_bytes // 4):
                    texts.setdefault(lang, []).append(part)
                    size += len(part)
                    if size >= shard_bytes:
                        yield store()
                        done, size, texts = done + 1, 0, {}
        if texts:
            yield store()

    lang, text = F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents.select(lang.alias("lang"), text.alias("text")).mapInArrow(run, CATALOGUE).write.parquet(f"{target}/catalogue")
    return spark.read.schema(CATALOGUE).parquet(f"{target}/catalogue")


def _files(catalogue: DataFrame) -> DataFrame:
    """The index files, each in a task of its own up to a limit."""
    files = catalogue.select("shard", "file").distinct()
    return files.repartition(max(1, min(files.count(), 10_000)), "shard")


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes, if most are small: all lowest bytes first, then the next ones."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Sorted rows by their first column."""
    return groupby((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), itemgetter(0))


def _dealt(found: np.ndarray, buckets: int) -> tuple[np.ndarray, dict[int, slice]]:
    """The order of ``found`` hashes by value, and which part of it belongs to each bucket of neighbouring hashes."""
    order = np.argsort(found)
    bucket = found[order].astype(np.int64) * buckets >> HASH_BITS
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(found))
    return order, {int(bucket[a]): slice(a, b) for a, b in zip(cuts, cuts[1:])}


def _counts(shard: int, size: int, found: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The hashes of a shard's phrases of one size and their counts, a row for each bucket."""
    order, parts = _dealt(found, buckets)
    found, counts = found[order].astype(np.int64), counts[order]
    columns = [
        pa.array(list(parts), pa.int32()), pa.repeat(pa.scalar(shard, pa.int64()), len(parts)), pa.repeat(pa.scalar(size, pa.int32()), len(parts)),
        pa.array([_packed(np.diff(found[p], prepend=0)) for p in parts.values()], pa.binary()), pa.array([_packed(counts[p]) for p in parts.values()], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "shard", "size", "hashes", "counts"])


def _frequent(counted: DataFrame, buckets: int, least: int) -> DataFrame:
    """Which of each shard's hashes occur ``least`` times or more in all shards together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _groups(batches):
            shards, sizes, hashes, counts = zip(*((shard, size, np.cumsum(_unpacked(h)), _unpacked(c)) for _, shard, size, h, c in rows))
            _, places = np.unique(np.concatenate(hashes), return_inverse=True)
            often = (np.bincount(places, np.concatenate(counts)) >= least)[places]
            parts = np.split(often, np.cumsum([len(h) for h in hashes])[:-1])
            some = [(shard, size, bucket, zstandard.compress(np.packbits(part).tobytes())) for shard, size, part in zip(shards, sizes, parts) if part.any()]
            yield pa.RecordBatch.from_pylist([dict(zip(MARKED.names, row)) for row in some], MARKED)

    return counted.repartition(min(buckets, 10_000), "bucket").sortWithinPartitions("bucket").mapInArrow(run, FREQUENT)


def _marked(found: np.ndarray, marks: dict[int, bytes], buckets: int) -> np.ndarray:
    """Whether each of the ``found`` hashes is frequent, by the marks of every bucket that has frequent ones."""
    order, parts = _dealt(found, buckets)
    kept = np.zeros(len(found), bool)
    for bucket, packed in marks.items():
        places = order[parts[bucket]]
        kept[places] = np.unpackbits(np.frombuffer(zstandard.decompress(packed), np.uint8), count=len(places))
    return kept


def frequent_parts(catalogue: DataFrame, folder: str, buckets: int, least: int) -> DataFrame:
    """Which words and pairs in each shard occur ``least`` times or more in all shards together."""
    source = qualified(catalogue.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(source)
        for batch in batches:
            for shard, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                index = WordIndex.load(storage, f"{root}/{file}")
                hashes, intervals = index.hashes(), index.single()
                for size in (1, 2):
                    words, counts = index.phrases(intervals, size)
                    yield _counts(shard, size, _joined(hashes, words), counts, buckets)
                    intervals = index.extend(intervals)

    return _frequent(_files(catalogue).mapInArrow(run, COUNTED), buckets, least)


def _extended(index: WordIndex, marks: dict[int, dict[int, bytes]], hashed: int, buckets: int) -> Iterator[tuple[int, np.ndarray, list[np.ndarray], np.ndarray]]:
    """(size, hashes, words by position, counts) of the phrases of each size whose parts are frequent.

    Phrases of up to ``hashed`` words have to be frequent themselves, by the marks of each size and bucket.
    """
    hashes, intervals = index.hashes(), index.single()
    for size in range(1, LONGEST + 1):
        words, counts = index.phrases(intervals, size)
        found = _joined(hashes, words)
        kept = _marked(found, marks.get(size, {}), buckets) if size <= hashed else np.ones(len(found), bool)
        yield size, found[kept], [w[kept] for w in words], counts[kept]
        # Marks are for all pairs, those of rare words included.
        intervals = index.extend(intervals, np.append(False, kept) if size > 1 else None)


def _from_shards(marks: DataFrame, source: str, schema: str, function: Callable[[int, WordIndex, dict], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``function`` makes of each shard's number, its index and its marks by size and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(source)
        listed = pq.read_table(f"{root}/catalogue", columns=["shard", "file"], filesystem=storage)
        files = dict(zip(listed["shard"].to_pylist(), listed["file"].to_pylist()))
        for shard, rows in _groups(batches):
            own: dict[int, dict[int, bytes]] = {}
            for _, size, bucket, packed in rows:
                own.setdefault(size, {})[bucket] = packed
            yield from function(shard, WordIndex.load(storage, f"{root}/{files[shard]}"), own)

    return marks.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, schema)


def count_phrases(catalogue: DataFrame, folder: str, least: int) -> DataFrame:
    """(lang, phrase, size, count) of all phrases of up to LONGEST words that occur ``least`` times or more in their language."""
    source = qualified(catalogue.sparkSession, folder)
    buckets = (catalogue.agg(F.sum("words")).first()[0] or 0) // BUCKET_WORDS + 1

    def triples(shard: int, index: WordIndex, marks: dict) -> Iterator[pa.RecordBatch]:
        for size, found, _, counts in _extended(index, marks, 2, buckets):
            if size == 3:
                yield _counts(shard, size, found, counts, buckets)
                return

    def report(_: int, index: WordIndex, marks: dict) -> Iterator[pa.RecordBatch]:
        for size, _, words, counts in _extended(index, marks, 3, buckets):
            phrase = pc.binary_join_element_wise(*(index.words.take(pa.array(w - 1)) for w in words), b" ")
            langs = index.langs.take(pa.array(words[0] - 1))
            yield pa.RecordBatch.from_arrays([langs, phrase, pa.repeat(pa.scalar(size, pa.int32()), len(phrase)), pa.array(counts)], ["lang", "phrase", "size", "count"])

    parts = checkpointed(frequent_parts(catalogue, folder, buckets, least))
    longer = _frequent(_from_shards(parts, source, COUNTED, triples), buckets, least)
    found = _from_shards(parts.unionByName(longer), source, "lang string, phrase binary, size int, count bigint", report)
    sums = found.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return sums.withColumn("phrase", F.col("phrase").cast("string"))


def mine_collocations(documents: DataFrame, folder: str, least: int = 30, most: int = 2000, scale: int = 2_000_000, within: int = 80, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The strongest phrases of two to LONGEST words in each language.

    Columns: lang, rank, phrase, ``a`` (how often it occurs), ``l`` and ``r`` (how often the parts of its weakest cut
    occur), ``n`` (words of the language) and score, ``scale * a / (l + r)`` rounded down for that cut. Left out
    are phrases within a longer one that occurs at least ``within`` percent as often. A null text is empty, a null
    language is 'und'. Indexes are written to ``folder``.
    """
    catalogue = index_texts(documents, folder, shard_bytes)
    counts = checkpointed(count_phrases(catalogue, folder, least))
    exact = "decimal(38,0)"
    words = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    # Phrases are many, though Spark takes them for as few as the catalogue's rows: never send them all to every task.
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)).hint("merge"), ["lang", side])
    score = F.expr(f"CAST(CAST(a AS {exact}) * {scale} AS {exact}) div (CAST(l AS {exact}) + r)").cast("long")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Parts of each phrase that are phrases themselves, with the most frequent phrase around them.
    places = F.expr("filter(flatten(transform(sequence(2, greatest(size - 1, 2)), m -> transform(sequence(1, size - m + 1), s -> struct(s, m)))), p -> p.m < size)")
    inner = candidates.where("size > 2").withColumn("place", F.explode(places))
    around = inner.select("lang", part(F.col("place.s"), F.col("place.m")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    covered = F.col("around").cast(exact) * 100 >= F.col("a").cast(exact) * within
    kept = weakest.join(around.hint("merge"), ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = catalogue.groupBy("lang").agg(F.sum("words").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
