"""Token ids in succinct files: one wavelet matrix per shard.

The matrix stores the ids as bit planes, most significant bit first; below each
plane the ids are parted stably by its bit.  Counts of ones per block make
single tokens, occurrence counts and occurrence positions available without
unpacking the shard.
"""

from __future__ import annotations

import json
import struct
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tablewash.llm.binary_files import read_files, write_files
from tablewash.llm.pair_merge import BoundedCache
from tablewash.tables import materialize

SHARD_TOKENS = 4_000_000
BLOCK = 512
ENDING = b"WVMX"
#: Marks that are never one token with the letters before them.
MARKS = ".,!?;:$&*%#"


#: Byte-level vocabularies write a byte that is no printable character as the next letter from 256 on.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = "".join(chr(256 + UNPRINTABLE.index(b) if b in UNPRINTABLE else b) for b in range(256))
#: Lower case of the Latin-1 characters, which doesn't depend on their neighbours.
LATIN_LOWER = bytes(range(256)).decode("latin-1").lower().encode("latin-1")
#: Words a task remembers; rare words make up most of the work, so a few hundred megabytes pay off.
CACHED_WORDS = 400_000


class WaveletMatrix:
    """A sequence of non-negative integers as bit planes with rank and select."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self.ones = [np.concatenate(([0], np.cumsum(np.bitwise_count(p.reshape(-1, BLOCK // 8)).sum(1))))
                     for p in planes]
        self.zeros = [n - int(ones[-1]) for ones in self.ones]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        n, planes = len(values), []
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
        for level in reversed(range(int(values.max(initial=0)).bit_length())):
            bits = (values >> level & 1).astype(bool)
            plane = np.zeros(-(-n // BLOCK) * BLOCK // 8, np.uint8)
            plane[:-(-n // 8)] = np.packbits(bits, bitorder="little")
            planes.append(plane)
            values = np.concatenate([values.take(np.flatnonzero(b)) for b in (~bits, bits)])
        return cls(n, planes)

    def rank(self, level: int, i: int) -> int:
        """Ones before position ``i`` of a plane."""
        block, rest = divmod(i, BLOCK)
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8:][:BLOCK // 8], bitorder="little")
        return int(self.ones[level][block]) + int(bits[:rest].sum())

    def token(self, i: int) -> int:
        """The value at position ``i``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> i % 8 & 1
            ones = self.rank(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, upto: int) -> tuple[int, int]:
        if value < 0 or value >> len(self.planes):
            return 0, 0
        low, high = 0, upto
        for level in range(len(self.planes)):
            a, b = self.rank(level, low), self.rank(level, high)
            if value >> len(self.planes) - 1 - level & 1:
                low, high = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, value: int, upto: int | None = None) -> int:
        """Occurrences of ``value`` before position ``upto``, by default in all."""
        low, high = self._range(value, self.n if upto is None else upto)
        return high - low

    def locate(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence (from 0) of ``value``."""
        low, high = self._range(value, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for level in reversed(range(len(self.planes))):
            one = i >= self.zeros[level]
            i = self._select(level, i - self.zeros[level] if one else i, one)
        return i

    def _select(self, level: int, k: int, one: bool) -> int:
        before = self.ones[level] if one else np.arange(len(self.ones[level])) * BLOCK - self.ones[level]
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8:][:BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[k - int(before[block])])

    def tokens(self) -> np.ndarray:
        """The whole sequence, put together from the lowest plane up."""
        values = np.zeros(self.n, np.min_scalar_type((1 << len(self.planes)) - 1))
        for height, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~bits)] = values[:zeros]
            above[np.flatnonzero(bits)] = values[zeros:] | values.dtype.type(1 << height)
            values = above
        return values


def pack_shard(order: tuple[int, int], ids: list, tokens: list[bytes]) -> bytes:
    """A shard file without its ending: matrix, document ids and sizes, and a header at the end."""
    matrix = WaveletMatrix.of(np.frombuffer(b"".join(tokens), "<u4"))
    parts = [zstandard.ZstdCompressor(level=1).compress(p.tobytes()) for p in matrix.planes]
    head = {"order": order, "n": matrix.n, "planes": [len(p) for p in parts], "ids": ids,
            "sizes": [len(t) // 4 for t in tokens]}
    packed = zstandard.ZstdCompressor().compress(json.dumps(head).encode())
    return b"".join([*parts, packed, struct.pack("<I", len(packed))])


def open_shard(data: bytes) -> tuple[dict, WaveletMatrix]:
    """Header (order, document ids and sizes) and matrix of a shard file."""
    if data[-4:] != ENDING:
        raise ValueError("not a token file")
    size, = struct.unpack("<I", data[-8:-4])
    unpack = zstandard.ZstdDecompressor().decompress
    head = json.loads(unpack(data[-8 - size:-8]))
    at, planes = 0, []
    for length in head["planes"]:
        planes.append(np.frombuffer(unpack(data[at:at + length]), np.uint8))
        at += length
    return head, WaveletMatrix(head["n"], planes)


class WordTokenizer:
    """Encodes texts with a lower-case tokenizer that drops white space, caching words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize  # looking up the model takes longer than a word
        self.cache = BoundedCache(self._word, CACHED_WORDS)

    def _word(self, word: str) -> bytes:
        """Packed ids of a word; one that differs from another in case or final marks is looked up there."""
        if word.isalpha():
            if word.isascii():
                if word.islower():
                    return array("I", [token.id for token in self.tokenize(word)]).tobytes()
                return self.cache[word.lower()]
            lower = word.lower()
            if word != lower:
                if max(word) <= "\xff":
                    return self.cache[lower]
            elif is_normalized("NFC", word):  # nothing to normalise or split
                letters, _ = charmap_decode(word.encode(), "strict", BYTE_LETTERS)
                return array("I", [token.id for token in self.tokenize(letters)]).tobytes()
        elif word[-1:] in MARKS:
            letters = word.rstrip(MARKS)
            if letters[-1:].lower().isalpha():
                return self.cache[letters] + self.cache[word[len(letters):]]
        if word.isascii() and "<|" not in word and word != word.lower():
            return self.cache[word.lower()]
        encoded, = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)
        return array("I", encoded.ids).tobytes()

    def encode(self, text: str) -> bytes:
        if "<|" not in text:  # may begin a special token, which is told by its case
            try:
                text = text.encode("latin-1").translate(LATIN_LOWER).decode("latin-1")
            except UnicodeEncodeError:
                pass  # words are put into lower case one by one
        return b"".join(map(self.cache.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(4)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write_token_files(df: DataFrame, path: str, encoder: Callable[[], Callable[[str], bytes]], end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write shards of about SHARD_TOKENS below ``path``, ascending by id.

    ``encoder`` makes the function from text to packed ids, once per task.  Each
    document ends with ``end_id``; a null or empty text has that id only.  Rows
    with a null id come first, rows of a repeated id in any order.
    """
    def shards(batches):
        encode, end = encoder(), struct.pack("<I", end_id)
        part, number, ids, tokens, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(key)
                tokens.append(encode(text.as_py() or "") + end)
                size += len(tokens[-1])
                if size >= 4 * SHARD_TOKENS:
                    yield pa.record_batch([pa.array([pack_shard((part, number), ids, tokens)], pa.binary())], ["shard"])
                    number, ids, tokens, size = number + 1, [], [], 0
        if ids:
            yield pa.record_batch([pa.array([pack_shard((part, number), ids, tokens)], pa.binary())], ["shard"])

    rows = df.select(df[id_col].alias("id"), df[text_col].cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    write_files(ordered.mapInArrow(shards, "shard binary"), path, ENDING)


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """One row per document of the shards below ``path``.

    ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the packed ids).  Starts add up the sizes of earlier
    shards, one row each.
    """
    names = ["id", "part", "number", "offset", "n_tokens", "ids_crc32"]

    def documents(batches):
        for batch in batches:
            for content in batch.column(1):
                head, matrix = open_shard(content.as_py())
                sizes = np.array(head["sizes"], np.int64)
                packed, ends = memoryview(matrix.tokens().astype("<u4").tobytes()), np.cumsum(sizes)
                checks = [zlib.crc32(packed[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), head["sizes"])]
                part, number = (np.full(len(sizes), x, np.int32) for x in head["order"])
                yield pa.record_batch([pa.array([None if i is None else str(i) for i in head["ids"]], pa.string()),
                                       pa.array(part), pa.array(number), pa.array(ends - sizes), pa.array(sizes),
                                       pa.array(checks, pa.int64())], names)

    rows = materialize(read_files(spark, path).mapInArrow(
        documents, "id string, part int, number int, offset long, n_tokens long, ids_crc32 long"))
    shards = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("size"))
    before = shards.selectExpr("part", "number", "sum(size) over (order by part, number) - size as before")
    return rows.join(before, ["part", "number"]).select(
        F.col("id").cast(id_type), (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
