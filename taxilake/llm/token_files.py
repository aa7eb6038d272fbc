"""Token ids of documents in compact binary files, in order of document id.

A file holds one Zstandard frame per document, so that a short document is read without its neighbours. Short
frames alone compress badly, so all files share a dictionary, trained on the ids of a few documents
and stored once beside them. A file looks like this:

* ``TOKENIDS``, the dictionary's SHA-256 (32 bytes), and the bytes of an id (1 byte: 2 or 4, little-endian);
* the frames;
* the index, an Arrow stream of doc_id, frame size and number of ids, then its length (8 bytes).

Tasks write files under names of their own and report them in the catalogue, which also says how many ids stand before
each file. What a lost or repeated task leaves behind is not in the catalogue and is never read.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from taxilake.llm.batches import from_texts
from taxilake.sources.shared_files import open_storage, qualified

MAGIC = b"TOKENIDS"
FILE_BYTES = 64 << 20
#: The dictionary's size, and the documents and characters of each that it is trained on.
DICTIONARY_BYTES, SAMPLE_DOCUMENTS, SAMPLE_CHARS = 64 << 10, 1000, 8000
CATALOGUE = "part int, place int, file string, documents bigint, tokens bigint, first_id bigint, last_id bigint"
#: Words whose ids a worker keeps.
KEPT_WORDS = 500_000
#: Where a text may be cut without changing its ids: at blanks, and after letters that another ASCII sign ends.
WORDS = re.compile(r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?=[\x00-@\[-`{-\x7f]|$)|[^ \n\t]+")
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
LETTERS_ONLY = re.compile(f"[{LETTERS}]+")
#: Characters cut into words at once, and words whose ids are looked up together.
STRETCH, WORDS_TOGETHER = 1 << 20, 600_000


class LetterWords:
    """Encodes words of Latin letters alone by the tokenizer's vocabulary, without its rules for blanks and signs.

    Works only for tokenizers that spell such words letter by letter and mark where words end; others are not ``usable``.
    """

    def __init__(self, tokenizer: Tokenizer):
        normalizer, splitter, model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        suffix = getattr(model, "end_of_word_suffix", None)

        def spelled(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            return "\n".join(piece for piece, _ in splitter.pre_tokenize_str(text)) if splitter else text

        spellings = {letter: spelled(letter) for letter in LETTERS}
        made = set("".join(spellings.values()))
        # Letters that others are spelled with come first, so that no spelling is changed again.
        self.changes = sorted(((a, b) for a, b in spellings.items() if a != b), key=lambda change: change[0] not in made)
        added = any(LETTERS_ONLY.fullmatch(token.content) for token in tokenizer.get_added_tokens_decoder().values())
        self.usable = bool(suffix) and not added and self._spell(LETTERS * 2) == spelled(LETTERS * 2)
        self.vocabulary = Tokenizer(model)
        self.ends = np.zeros(tokenizer.get_vocab_size(), bool)
        if self.usable:
            self.ends[[i for token, i in self.vocabulary.get_vocab().items() if token.endswith(suffix)]] = True

    def _spell(self, words: str) -> str:
        for letter, spelling in self.changes:
            words = words.replace(letter, spelling)
        return words

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids end."""
        spelled = self._spell("\n".join(words)).split("\n")
        (encoding,) = self.vocabulary.encode_batch_fast([spelled], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, np.int64)
        return ids, np.flatnonzero(self.ends[ids]) + 1


class WordEncoder:
    """Encodes texts word by word with the tokenizers library and keeps the ids of words it has met."""

    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.letter_words = LetterWords(self.tokenizer)
        self.kind = np.dtype("<u2" if max(end_id, self.tokenizer.get_vocab_size()) < 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        self.known: dict[str, bytes] = {}

    def _learn(self, strings: list[str]) -> None:
        """Keep the ids of ``strings`` without blanks, put together from those of their words."""
        plain = set(filter(LETTERS_ONLY.fullmatch, strings))
        cut = {string: WORDS.findall(string) for string in strings if string not in plain}
        words = [word for word in set().union(*cut.values()) - plain if word not in self.known]
        if self.letter_words.usable:
            plain.update(filter(LETTERS_ONLY.fullmatch, words))
            letters = list(plain)
            ids, ends = self.letter_words.encode(letters) if letters else ([], [])
            if len(ends) == len(letters):  # else the vocabulary lacks a letter
                self._keep(letters, ids, [0, *ends])
                plain.clear()
        words = [word for word in {*words, *plain} if word not in self.known]
        if words:
            encoding = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            self._keep(words, encoding.ids, np.searchsorted(np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)))
        for string, words in cut.items():
            if len(words) != 1:
                self.known[string] = b"".join(map(self.known.__getitem__, words))

    def _keep(self, words: list[str], ids: Sequence[int], cuts: Sequence[int]) -> None:
        packed = np.asarray(ids).astype(self.kind).tobytes()
        cuts = (np.array(cuts, np.int64) * self.kind.itemsize).tolist()
        self.known.update((word, packed[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text and the end id, packed."""
        held, count, done = [], 0, []
        for text in texts:
            at, end = 0, -1
            while end < len(text):
                end = text.find(" ", at + STRETCH)
                end = len(text) if end < 0 else end
                stretch = text[at:end].replace("\n", " ").replace("\t", " ")
                held.append((stretch, end == len(text)))
                at, count = end, count + stretch.count(" ") + 1
                if count >= WORDS_TOGETHER:
                    yield from self._packed(held, done)
                    held, count = [], 0
        if held:
            yield from self._packed(held, done)

    def _packed(self, held: list[tuple[str, bool]], done: list[bytes]) -> Iterator[bytes]:
        """The texts that end among the stretches in ``held``; ``done`` keeps what is known of the one that doesn't."""
        split = pc.split_pattern(pa.array([stretch for stretch, _ in held], pa.large_string()), " ")
        strings = split.values.dictionary_encode()
        distinct = strings.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [string for string in distinct if string not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known = {string: self.known[string] for string in distinct if string in self.known}
        if new:
            self._learn(new)
        packed = [self.known[string] for string in distinct]
        ids, sizes = np.frombuffer(b"".join(packed), self.kind), np.fromiter(map(len, packed), np.int64, len(packed)) // self.kind.itemsize
        chosen = strings.indices.to_numpy()
        lengths = sizes[chosen]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        # Where each id of the stretches stands among those of the distinct strings.
        places = np.repeat((np.cumsum(sizes) - sizes)[chosen] - ends[:-1], lengths) + np.arange(ends[-1])
        ids, cuts = ids[places], ends[split.offsets.to_numpy()].tolist()
        for (_, last), start, end in zip(held, cuts, cuts[1:]):
            done.append(ids[start:end].tobytes())
            if last:
                yield b"".join([*done, self.end])
                done.clear()


_encoders: dict[tuple[str, int], WordEncoder] = {}  # of this worker


def _encoder(tokenizer: str, end_id: int) -> WordEncoder:
    key = hashlib.sha256(tokenizer.encode()).hexdigest(), end_id
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer, end_id)
    return _encoders[key]


def train_dictionary(documents: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A Zstandard dictionary for packed ids, from the starts of up to SAMPLE_DOCUMENTS documents chosen by hash."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    starts = documents.select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).where("text != ''").orderBy(F.xxhash64("text")).limit(SAMPLE_DOCUMENTS)

    def run(_: list[pa.Array], texts: list[bytes]) -> list[pa.Array]:
        encoder = _encoder(shared.value, end_id)
        return [pa.array(list(encoder.encode(t.decode("utf-8", "replace") for t in texts)), pa.binary())]

    samples = [bytes(r.ids) for r in from_texts(starts, [], "text", "ids binary", run).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they serve as they are
        return b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)


class _TokenFile:
    """One file being written."""

    def __init__(self, folder: str, dictionary: bytes, id_bytes: int):
        self.storage, root = open_storage(folder)
        self.name = f"{uuid.uuid4().hex}.ids"
        self.stream = self.storage.open_output_stream(f"{root}/{self.name}", compression=None)
        self.stream.write(MAGIC + hashlib.sha256(dictionary).digest() + bytes([id_bytes]))
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False)
        self.id_bytes, self.written, self.index = id_bytes, 0, []

    def add(self, doc_id: int | None, packed: bytes) -> None:
        frame = self.compressor.compress(packed)
        self.stream.write(frame)
        self.written += len(frame)
        self.index.append((doc_id, len(frame), len(packed) // self.id_bytes))

    def close(self, part: int, place: int) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in zip(*self.index)]
        batch = pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "tokens"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(batch)
        index = sink.getvalue().to_pybytes()
        self.stream.write(index + struct.pack("<Q", len(index)))
        self.stream.close()
        ids = [i for i, _, _ in self.index if i is not None]
        row = (part, place, self.name, len(self.index), sum(n for _, _, n in self.index), min(ids, default=None), max(ids, default=None))
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, [pa.int32(), pa.int32(), pa.string(), *[pa.int64()] * 4])], [c.split()[0] for c in CATALOGUE.split(", ")])


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode every document (doc_id, text) and store its ids with ``end_id`` after them; return the stored catalogue.

    Documents come in order of doc_id, a null id first; those that share an id are ordered by a hash of their text. A null text
    is empty. ``tokenizer_file`` is a vocabulary of the tokenizers library, read on the calling machine.
    """
    spark = documents.sparkSession
    target = qualified(spark, folder)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    dictionary = train_dictionary(documents, tokenizer, end_id)
    storage, root = open_storage(target)
    storage.create_dir(root, recursive=True)
    with storage.open_output_stream(f"{root}/{hashlib.sha256(dictionary).hexdigest()}.dictionary", compression=None) as stream:
        stream.write(dictionary)
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, dictionary = _encoder(shared.value[0], end_id), shared.value[1]
        part, place, file = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            texts = ((text.as_py() or b"").decode("utf-8", "replace") for text in batch.column(1))
            for doc_id, packed in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                file = file or _TokenFile(target, dictionary, encoder.kind.itemsize)
                file.add(doc_id, packed)
                if file.written >= file_bytes:
                    yield file.close(part, place)
                    place, file = place + 1, None
        if file:
            yield file.close(part, place)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows.orderBy("doc_id", F.xxhash64("text")).mapInArrow(run, CATALOGUE).write.parquet(f"{target}/catalogue")
    return spark.read.schema(CATALOGUE).parquet(f"{target}/catalogue")


def read_token_files(catalogue: DataFrame, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it) and ``token_ids`` (little-endian 32-bit numbers) of the stored documents.

    With ``doc_ids`` only files whose range holds one of them are opened, and only the frames of those documents
    read. :func:`as_array` turns the ids into an array.
    """
    source = qualified(catalogue.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(source)
        for name, before in ((n, b) for batch in batches for n, b in zip(*(c.to_pylist() for c in batch.columns))):
            with storage.open_input_file(f"{root}/{name}") as stream:
                yield from _documents(storage, root, stream, before, doc_ids)

    order = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file, not document
    files = catalogue.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    if doc_ids is not None:
        files = files.where(F.exists(F.lit(list(doc_ids)).cast("array<bigint>"), lambda i: i.between(F.col("first_id"), F.col("last_id"))))
    tasks = max(1, min(catalogue.count(), 10_000))
    return files.select("file", "before").repartition(tasks).mapInArrow(run, "doc_id bigint, start bigint, token_ids binary")


def _documents(storage, root: str, stream, before: int, doc_ids: list[int] | None) -> Iterator[pa.RecordBatch]:
    head = stream.read(len(MAGIC) + 33)
    name = head[len(MAGIC) : -1].hex()
    with storage.open_input_stream(f"{root}/{name}.dictionary", compression=None) as file:
        dictionary = file.read()
    if head[: len(MAGIC)] != MAGIC or hashlib.sha256(dictionary).hexdigest() != name:
        raise ValueError("not a file of token ids, or its dictionary is damaged")
    size = stream.size()
    (length,) = struct.unpack("<Q", stream.read_at(8, size - 8))
    index = pa.ipc.open_stream(stream.read_at(length, size - 8 - length)).read_all()
    sizes, tokens = index["size"].to_numpy(), index["tokens"].to_numpy()
    places, starts = len(head) + np.cumsum(sizes) - sizes, before + np.cumsum(tokens) - tokens
    chosen = range(len(index)) if doc_ids is None else np.flatnonzero(np.isin(index["doc_id"].fill_null(-1).to_numpy(), doc_ids) & index["doc_id"].is_valid().to_numpy())
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    rows, held = [], 0
    for i in chosen:
        packed = decompressor.decompress(stream.read_at(int(sizes[i]), int(places[i])))
        rows.append((int(i), np.frombuffer(packed, f"<u{head[-1]}").astype("<u4").tobytes()))
        held += len(rows[-1][1])
        if held >= 8 << 20:
            yield _batch(index, starts, rows)
            rows, held = [], 0
    yield _batch(index, starts, rows)


def _batch(index: pa.Table, starts: np.ndarray, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    places = np.array([i for i, _ in rows], np.int64)
    ids = index["doc_id"].combine_chunks().take(pa.array(places))
    return pa.RecordBatch.from_arrays([ids, pa.array(starts[places]), pa.array([p for _, p in rows], pa.binary())], ["doc_id", "start", "token_ids"])


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def as_array(token_ids: pa.Array) -> pa.Array:
    """Packed token ids as an array."""
    packed = [b or b"" for b in token_ids.to_pylist()]
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
