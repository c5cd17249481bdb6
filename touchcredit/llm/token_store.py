"""Token ids on disk as independently compressed frames with a seek table.

A file holds one zstandard frame per document, a skippable frame with the document ids, and
the seek table of the public seekable zstandard format: for every frame its compressed size,
its size and a checksum of its content. A reader takes the tables from the end of the file
and then decompresses only the documents it wants. Plain zstandard tools can read the files
as well.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import tokenizers
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

SKIPPABLE = 0x184D2A5E
IDS_FRAME = 0x184D2A50
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_ID = np.iinfo(np.int64).min
CACHED_WORDS = 800_000
#: Letters that stay letters in lower case, and marks behind them other than apostrophes.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_WRITTEN = "part int, path string, documents long, tokens long"
_TOKENS = "doc_id long, start long, n_tokens long, ids binary"


class TokenFileWriter:
    """Write documents' ids, one frame each; ids take two bytes if the vocabulary allows."""

    def __init__(self, out: BinaryIO, vocabulary: int):
        self.out = out
        self.width = "<u2" if vocabulary <= 1 << 16 else "<u4"
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=False)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append one document."""
        content = ids.astype(self.width).tobytes()
        frame = self.packer.compress(content)
        self.out.write(frame)
        self.entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.tokens += len(ids)

    def finish(self) -> None:
        """Write the document ids and the seek table."""
        ids = self.width.encode() + np.array(self.doc_ids, dtype="<i8").tobytes()
        self.out.write(np.array([IDS_FRAME, len(ids)], dtype="<u4").tobytes() + ids)
        entries = np.array([*self.entries, (8 + len(ids), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], dtype=_ENTRY).tobytes()
        footer = np.uint32(len(self.entries) + 1).tobytes() + bytes([HAS_CHECKSUMS]) + np.uint32(SEEKABLE).tobytes()
        self.out.write(np.array([SKIPPABLE, len(entries) + len(footer)], dtype="<u4").tobytes() + entries + footer)


class TokenFileReader:
    """Random access to a token file's documents by their place in the file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        end = source.size()
        source.seek(end - 9)
        footer = source.read(9)
        if np.frombuffer(footer[5:], "<u4")[0] != SEEKABLE or footer[4] != HAS_CHECKSUMS:
            raise ValueError("not a seekable token file")
        table = int(np.frombuffer(footer[:4], "<u4")[0]) * _ENTRY.itemsize
        source.seek(end - 9 - table)
        entries = np.frombuffer(source.read(table), dtype=_ENTRY)
        self.offsets = np.concatenate(([0], np.cumsum(entries["packed"], dtype=np.int64)))
        self.entries = entries[:-1]
        source.seek(int(self.offsets[-2]) + 8)
        ids = source.read(int(entries["packed"][-1]) - 8)
        self.width = ids[:3].decode()
        self.doc_ids = np.frombuffer(ids[3:], dtype="<i8")
        self.sizes = self.entries["size"] // np.dtype(self.width).itemsize
        self.unpacker = zstandard.ZstdDecompressor()

    def read(self, place: int) -> np.ndarray:
        """Ids of one document, checked against the table's checksum."""
        self.source.seek(int(self.offsets[place]))
        size = int(self.entries["size"][place])
        content = self.unpacker.decompress(self.source.read(int(self.entries["packed"][place])), max_output_size=size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.entries["checksum"][place]:
            raise ValueError(f"document {place} of the token file is damaged")
        return np.frombuffer(content, dtype=self.width).astype("<u4")


class WordEncoder(dict):
    """Encode texts through a BPE tokenizer, word by word, remembering words already seen.

    Holds for tokenizers that lower-case texts and drop white space before anything else
    looks at it, so that no token depends on the word next to it, and that part letters from
    marks. A word of plain letters then needs none of the tokenizer's text rules, only its
    merges, and shares them with the same word in other case or before other marks.
    """

    def __init__(self, definition: str):
        super().__init__({"": b""})
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        rules = json.loads(definition)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in rules["merges"]]
        # New words don't come twice, so the library's own cache would only cost time.
        self.merge = tokenizers.models.BPE(
            rules["vocab"], merges, cache_capacity=0, end_of_word_suffix=rules.get("end_of_word_suffix")
        ).tokenize
        by_bytes = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: by_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, without special tokens."""
        ids = b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        return np.frombuffer(ids, dtype="<u4")

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD(word)
        if plain is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            known = struct.pack(f"<{len(ids)}I", *ids)
        else:
            letters = plain[1].lower()
            if letters == word:
                ids = [token.id for token in self.merge(word.translate(self.spelling))]
                known = struct.pack(f"<{len(ids)}I", *ids)
            else:
                known = self[letters] + self[plain[2]]
        self[word] = known
        return known


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that they share its known words."""
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode all texts and write their ids in ascending ``doc_id`` order.

    ``folder`` must be reachable from every executor; any address that Arrow's file systems
    know will do. Each document gets ``end_id`` appended. Returns one row per file: ``part``,
    ``path``, ``documents``, ``tokens``. A task that runs again writes a file of a new name,
    and only files of finished tasks are listed.

    Defined cases: a null text is empty; rows without a ``doc_id`` come first; repeated ids
    are ordered by text; an empty table writes no file; other columns are not stored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = max(end_id + 1, max(tokenizers.Tokenizer.from_str(definition).get_vocab().values()) + 1)
    folder = f"{folder}/tokens-{uuid.uuid4().hex}"
    end = np.array([end_id], dtype="<u4")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encoder = None, word_encoder(definition)
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if writer is None and len(batch):
                store.create_dir(root, recursive=True)
                writer = TokenFileWriter(store.open_output_stream(path, compression=None), vocabulary)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer.add(doc_id, np.concatenate((encoder.encode(text.as_py() or ""), end)))
        if writer is not None:
            writer.finish()
            writer.out.close()
            row = {"part": part, "path": path, "documents": len(writer.doc_ids), "tokens": writer.tokens}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, _WRITTEN).checkpoint()


def read_tokens(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Read files listed by :func:`write_tokens`: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers. The list of files, one per partition, is all that the driver sees.
    """
    start, jobs = 0, []
    for part, path, _, tokens in sorted(files.collect()):
        jobs.append((json.dumps([path, start]),))
        start += tokens

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, begin in map(json.loads, batch.column(0).to_pylist()):
                with store.open_input_file(path) as source:
                    reader = TokenFileReader(source)
                    starts = begin + np.concatenate(([0], np.cumsum(reader.sizes, dtype=np.int64)))
                    for first in range(0, len(reader.sizes), 500):
                        places = range(first, min(first + 500, len(reader.sizes)))
                        rows = slice(places.start, places.stop)
                        ids = reader.doc_ids[rows]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(ids, mask=ids == NO_ID), pa.array(starts[rows]),
                                pa.array(reader.sizes[rows].astype(np.int64)),
                                pa.array([reader.read(i).tobytes() for i in places], pa.binary()),
                            ],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )

    listed = spark.createDataFrame(jobs, "job string").repartition(max(1, len(jobs)))
    return listed.mapInArrow(read, _TOKENS)
