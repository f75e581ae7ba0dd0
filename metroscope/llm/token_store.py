"""Token ids of a corpus in compressed shard files that can be searched as they are.

Documents are put in order of their key, encoded, and written in shards.  A
shard is one file: a wavelet matrix of all its ids, each bit plane compressed by
itself, and a table of its documents.  ``TokenShard`` reads single ids, counts
and finds a token in it; ``read_documents`` turns a whole store back into ids.

A store is a folder of shard files and ``manifest``, the table of the files that
make it up.  Tasks that were repeated leave files that the manifest doesn't name.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.llm.files import locate
from metroscope.llm.shared import dealt_out
from metroscope.llm.wavelet import WaveletMatrix
from metroscope.llm.word_hashes import slices

MAGIC = b"TOKENWM1"
#: Ids after which a shard is closed; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 23
#: Bytes of words and their ids that a worker remembers, at most twice over.
REMEMBERED_BYTES = 64 << 20
#: Memory that an entry takes besides its word and ids.
ENTRY_BYTES = 150

#: Lower-case words that show how a tokenizer treats such words.
PROBES = ("a", "word", "tokenizer", "xqzjvk", "internationalisation", "été", "größenwahn", "ñandú", "слово", "漢字")
# Byte-level models write a byte as a character: itself if it can be seen, else one from 256 on.
_SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SEEN)}

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ENCODERS: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that split at white space and drop it: the ids of a text are
    then those of its words in a row.  Words are remembered in two generations:
    when the new one is full, the old one is forgotten, but for the words used since.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.kind = "<u2" if max(vocabulary.values()) < 1 << 16 else "<u4"
        self.new: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        self.new_bytes = 0
        # Whether an id is the last of a word, for models that mark this in their vocabulary.
        suffix = json.loads(spec)["model"].get("end_of_word_suffix")
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        # Whether case and a comma or full stop behind a word change nothing about the word's own ids.
        plain, comma, stop, both = self._ids(["word", ",", ".", "Word,"])
        self.folds = both.tolist() == [*plain, *comma]
        # Whether the model by itself gives a plain word's ids, so that the steps before it can be spared.
        self.model = self.tokenizer.model
        self.direct = all(self._plain_ids(w.encode()) == ids.tobytes() for w, ids in zip(PROBES, self._ids(list(PROBES))))
        self.marks = {b",": comma.tobytes(), b".": stop.tobytes()}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain_ids(self, word: bytes) -> bytes:
        tokens = self.model.tokenize(word.decode("latin-1").translate(_BYTE_NAMES))
        return array("H" if self.kind == "<u2" else "I", [t.id for t in tokens]).tobytes()

    def _remember(self, word: bytes, ids: bytes) -> None:
        self.new[word] = ids
        self.new_bytes += len(word) + len(ids) + ENTRY_BYTES

    def _learn(self, words: list[bytes]) -> None:
        """Adds the words' ids.  Words of letters go many in one text, told apart by the ids that end a word."""
        if self.direct:
            rest = []
            for word in words:
                text = word.decode()
                if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                    self._remember(word, self._plain_ids(word))
                else:
                    rest.append(word)
            words = rest
        texts = [w.decode() for w in words]
        letters = [i for i, t in enumerate(texts) if t.isalpha() and t.lower().isalpha()] if self.last.any() else []
        runs = [letters[i:i + 64] for i in range(0, len(letters), 64)]
        alone = set(range(len(words))).difference(letters)
        for run, ids in zip(runs, self._ids([" ".join(texts[i] for i in run) for run in runs])):
            stops = np.flatnonzero(self.last[ids]) + 1
            if len(stops) != len(run):
                alone.update(run)
                continue
            raw, size, at = ids.tobytes(), ids.itemsize, 0
            for i, stop in zip(run, (stops * size).tolist()):
                self._remember(words[i], raw[at:stop])
                at = stop
        rest = sorted(alone)
        for i, ids in zip(rest, self._ids([texts[i] for i in rest])):
            self._remember(words[i], ids.tobytes())

    def _lookup(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word.

        Variants of an ASCII word in case, or with a comma or full stop behind it,
        are looked up as one where the tokenizer treats them alike.
        """
        if self.new_bytes > REMEMBERED_BYTES:
            self.old, self.new, self.new_bytes = self.new, {}, 0
        marked: list[tuple[int, bytes]] = []
        if self.folds:
            stems = []
            for i, word in enumerate(words):
                if word.isalpha():
                    stems.append(word.lower())
                elif word[-1] in b",." and word[:-1].isalpha():
                    stems.append(word[:-1].lower())
                    marked.append((i, word[-1:]))
                else:
                    stems.append(word)
        else:
            stems = words
        new, old = self.new, self.old
        found = list(map(new.get, stems))
        missing = [i for i, ids in enumerate(found) if ids is None]
        unknown = set()
        for stem in {stems[i] for i in missing}:
            if stem in old:
                self._remember(stem, old[stem])
            else:
                unknown.add(stem)
        if unknown:
            self._learn(list(unknown))
        for i in missing:
            found[i] = new[stems[i]]
        for i, mark in marked:
            found[i] += self.marks[mark]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.

        Arrow finds the distinct words, so Python touches each of them once for many texts.
        """
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        bounds = offsets - offsets[0]
        inside = ~_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = bounds[:-1][bounds[:-1] < len(data)]
        begins[first] = inside[first]
        starts = np.flatnonzero(begins)
        # Each word with the white space behind it, up to the next word.
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.r_[starts, len(data)].astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        _, ends, distinct = words.dictionary.buffers()
        distinct = distinct.to_pybytes() if distinct else b""
        ends = np.frombuffer(ends, np.int64)[:len(words.dictionary) + 1].tolist()
        found = self._lookup([distinct[a:b].rstrip() for a, b in zip(ends, ends[1:])])
        which = words.indices.to_numpy()
        size = np.array([len(x) for x in found], np.int64) // np.dtype(self.kind).itemsize
        upto = np.r_[0, np.cumsum(size[which])]
        shift = (np.cumsum(size) - size)[which] - upto[:-1]
        ids = np.frombuffer(b"".join(found), self.kind)[np.repeat(shift, size[which]) + np.arange(upto[-1])]
        return ids, np.diff(upto[np.searchsorted(starts, bounds)])


def _encoder(spec: str) -> WordEncoder:
    """The worker's encoder, kept from task to task with the words it knows."""
    key = zlib.crc32(spec.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(spec)
    return _ENCODERS[key]


def _release_encoders() -> None:
    """Frees what a worker remembers from encoding, as it may live on for other tasks."""
    _ENCODERS.clear()


def _write_shard(path: str, ids: np.ndarray, documents: pa.Table) -> None:
    """One file: magic, length of the directory, directory (JSON), sections."""
    width = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
    matrix = WaveletMatrix.build(ids, width)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as out:
        out.write_table(documents)
    parts = [sink.getvalue().to_pybytes(), *(p.tobytes() for p in matrix.planes)]
    packed = [pa.compress(p, "zstd", asbytes=True) for p in parts]
    head = json.dumps({"n": len(ids), "sizes": [len(p) for p in packed], "raw": [len(p) for p in parts]}).encode()
    system, place = locate(path)
    system.create_dir(os.path.dirname(place), recursive=True)
    with system.open_output_stream(place) as out:
        out.write(MAGIC + len(head).to_bytes(4, "little") + head)
        for p in packed:
            out.write(p)


class TokenShard:
    """A shard file: ``documents`` (key, n_tokens) in order and ``ids``, the wavelet matrix of all their ids."""

    def __init__(self, path: str):
        system, place = locate(path)
        with system.open_input_stream(place) as file:
            if file.read(8) != MAGIC:
                raise ValueError(f"{path} is not a token shard")
            head = json.loads(file.read(int.from_bytes(file.read(4), "little")))
            parts = [pa.decompress(file.read(size), raw, "zstd") for size, raw in zip(head["sizes"], head["raw"])]
        self.documents = pa.ipc.open_stream(parts[0]).read_all()
        self.ids = WaveletMatrix(np.stack([np.frombuffer(p, np.uint8) for p in parts[1:]]), head["n"])


def write_tokens(
    docs: DataFrame, tokenizer: str, end_id: int, path: str, key: str = "doc_id", text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encodes ``docs`` into a new store at ``path`` and returns its manifest.

    ``tokenizer`` is a file of the tokenizers library whose white space only
    separates words; ``end_id`` ends every document.  Documents are in ascending
    order of ``key``, null first; rows with equal keys are ordered by text.  A null
    text counts as empty and has the end id alone.  Other columns play no part.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        ids: list[np.ndarray] = []
        keys: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        written = held = 0

        def close() -> pa.RecordBatch:
            nonlocal ids, keys, sizes, written, held
            name = f"{path}/{uuid.uuid4().hex}.tokens"
            documents = pa.table({"key": pa.chunked_array(keys), "n_tokens": pa.array(np.concatenate(sizes))})
            _write_shard(name, np.concatenate(ids), documents)
            row = pa.record_batch({"first": keys[0][:1], "nth": pa.array([written], pa.int32()), "file": pa.array([name]),
                                   "n_documents": pa.array([len(documents)], pa.int64()), "n_tokens": pa.array([held], pa.int64())})
            ids, keys, sizes, written, held = [], [], [], written + 1, 0
            return row

        for batch in batches:
            for at, texts in slices(batch.column(1)):
                found, size = encoder.encode(texts)
                ids.append(np.insert(found, np.cumsum(size), end_id))
                keys.append(batch.column(0).slice(at, len(texts)))
                sizes.append(size + 1)
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield close()
        if sizes:
            yield close()

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    manifest = rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(
        encode, f"first {kind}, nth int, file string, n_documents long, n_tokens long")
    manifest.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_documents(
    spark: SparkSession, path: str, columns: str = "ids array<int>",
    of: Callable[[np.ndarray], tuple] = lambda ids: (ids.view("<i4"),),
) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``columns``, which ``of`` makes of its ids (by default the ids themselves)."""
    manifest = spark.read.parquet(f"{path}/manifest")
    earlier = Window.orderBy("first", "nth").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
    kind = manifest.schema["first"].dataType.simpleString()
    names = [c.split()[0] for c in columns.split(", ")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_encoders()
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = TokenShard(file)
                ids = shard.ids.values("<u2" if shard.ids.width <= 16 else "<u4")
                n = shard.documents.column("n_tokens").to_numpy()
                stops = np.cumsum(n)
                for at in range(0, len(n), 1024):
                    part = slice(at, at + 1024)
                    made = zip(*(of(ids[b - k:b].astype("<u4")) for b, k in zip(stops[part], n[part])))
                    yield pa.record_batch(
                        [shard.documents.column("key").slice(at, 1024).combine_chunks(), pa.array(start + stops[part] - n[part]),
                         pa.array(n[part]), *(pa.array(list(m)) for m in made)], ["doc_id", "start", "n_tokens", *names])

    return dealt_out(files).mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, {columns}")
