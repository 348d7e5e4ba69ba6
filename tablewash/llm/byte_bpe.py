"""Byte-level BPE encoding and decoding.

Texts are cut into words without regular expressions.  Every code point gets
a class, every class is a function on the states of a small automaton, and
functions compose associatively; so the state at every position of a long
stretch of text comes from a blocked scan over arrays.  A word starts wherever
state and class say so.  The words then go through pair merging, which is
cached per word, and each token keeps its byte offset for decoding.
"""

from __future__ import annotations

import base64
import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tablewash.llm.pair_merge import BoundedCache, merge_pairs

CHUNK_CHARS = 1_000_000

# Classes of code points.  QUOTE1 and QUOTE2 are apostrophes before a one- or
# two-letter English ending; *_LAST is the white space right before a word.
LETTER, NUMBER, OTHER, SPACE, QUOTE1, QUOTE2, BLANK_LAST, SPACE_LAST, BREAK = range(9)
# States: inside a run of one kind, after a leading blank, one or two letters
# short of the end of an English ending, or with the word closed.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, LED, NEED1, NEED2, CLOSED = range(8)

WHITE_SPACE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, kind: int) -> tuple[int, bool]:
    """State after a code point of class ``kind``, and whether it starts a word."""
    if state in (NEED1, NEED2) and kind == LETTER:
        return (CLOSED if state == NEED1 else NEED1), False
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}
    if kind in (QUOTE1, QUOTE2):
        if state in (IN_OTHERS, LED):
            return IN_OTHERS, False
        return (NEED1 if kind == QUOTE1 else NEED2), True
    if kind in runs:
        return runs[kind], state not in (runs[kind], LED)
    if kind == SPACE:
        return IN_SPACE, state != IN_SPACE
    return (LED if kind == BLANK_LAST else CLOSED), True


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Composition table of the transition functions, their values, starts, class functions.

    The functions reachable by composing those of single classes are few, so
    each is a number and composing two is one table lookup.
    """
    states = range(8)
    base = [tuple(_step(s, k)[0] for s in states) for k in range(9)]
    number = {f: i for i, f in enumerate(dict.fromkeys(base))}
    todo = list(number)
    for f in todo:
        for g in base:
            h = tuple(g[x] for x in f)
            if h not in number:
                number[h] = len(number)
                todo.append(h)
    functions = np.array(list(number), np.uint8)
    compose = np.array([[number[tuple(int(g[x]) for x in f)] for g in functions] for f in functions],
                       np.uint16)
    starts = np.array([[_step(s, k)[1] for k in range(9)] for s in states])
    return compose, functions, starts, np.array([number[f] for f in base], np.uint16)


@lru_cache(1)
def code_classes() -> np.ndarray:
    """Class of every code point, before neighbours are looked at.

    Letters and numbers are those of the Unicode version the public encoder
    library uses: it returns the characters of a class out of all there are.
    """
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    for kind, group in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        members = tiktoken.Encoding("class", pat_str=group, special_tokens={},
                                    mergeable_ranks={bytes([b]): b for b in range(256)})
        found = bytes(members.encode_ordinary(every)).decode("utf-8")
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    table[WHITE_SPACE] = SPACE
    return table


def _states(kinds: np.ndarray) -> np.ndarray:
    """State after every position, by a blocked scan over transition functions."""
    compose, functions, _, of_class = _automaton()
    n = len(kinds)
    width = max(1, int(n ** 0.5))
    blocks = -(-n // width)
    steps = np.full(blocks * width, BREAK, np.uint8)
    steps[:n] = kinds
    steps = np.ascontiguousarray(of_class[steps].reshape(blocks, width).T)
    total = steps[0]
    for row in steps[1:]:
        total = compose[total, row]
    state, entry = CLOSED, np.empty(blocks, np.uint8)
    for i, f in enumerate(total):
        entry[i] = state
        state = functions[f, state]
    out = np.empty((width, blocks), np.uint8)
    for i, row in enumerate(steps):
        entry = out[i] = functions[row, entry]
    return np.ascontiguousarray(out.T).reshape(-1)[:n]


def split_words(texts: list[str]) -> list[list[str]]:
    """Cut every text into the words that pair merging treats one by one.

    The cuts are those of the pattern of English endings (``'s``, ``'ll``),
    letter runs, number runs and runs of other characters, each with one
    leading blank, and white space.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1) - 1
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = code_classes()[codes]
    kinds[ends] = BREAK

    following = np.append(kinds[1:], BREAK)
    last = (kinds == SPACE) & (following != SPACE) & (following != BREAK)
    kinds[last] = np.where(codes[last] == 32, BLANK_LAST, SPACE_LAST)
    quotes = np.flatnonzero((codes == ord("'")) & (kinds == OTHER))
    if len(quotes):
        one = codes[np.minimum(quotes + 1, len(codes) - 1)]
        two = codes[np.minimum(quotes + 2, len(codes) - 1)]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE1
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = QUOTE2

    states = np.concatenate(([CLOSED], _states(kinds)[:-1]))
    cuts = np.flatnonzero(_automaton()[2][states, kinds])
    upto = np.searchsorted(cuts, ends)
    cuts = cuts.tolist()
    words, first = [], 0
    for cut in upto.tolist():  # cuts[cut] is the break after the text
        at = cuts[first:cut + 1]
        words.append([joined[a:b] for a, b in zip(at, at[1:])])
        first = cut + 1
    return words


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = [bytes([b]) for b in range(256)]
        size = max(ranks.values(), default=-1) + 1
        tokens = [b""] * size
        for token, i in ranks.items():
            tokens[i] = token
        self.sizes = np.fromiter(map(len, tokens), np.int64, size)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.cache = BoundedCache(self._merge)

    def _merge(self, word: str) -> bytes:
        raw = word.encode("utf-8", "surrogatepass")
        whole = self.ranks.get(raw)
        if whole is not None:
            return whole.to_bytes(4, "little")
        parts = merge_pairs([self.single[b] for b in raw], self.ranks.get)
        return b"".join(self.ranks[p].to_bytes(4, "little") for p in parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text, as packed little-endian 32-bit integers."""
        return [b"".join(map(self.cache.__getitem__, words)) for words in split_words(texts)]

    def offsets(self, ids: bytes) -> bytes:
        """Byte position at which each token starts, packed as 64-bit integers."""
        sizes = self.sizes[np.frombuffer(ids, "<u4")]
        return (np.cumsum(sizes) - sizes).astype("<i8").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes the tokens stand for: each is copied to its offset."""
        ids = np.frombuffer(ids, "<u4")
        sizes = self.sizes[ids]
        shift = self.begins[ids] - np.frombuffer(offsets, "<i8")
        return self.bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


@lru_cache(4)
def load_bpe(ranks_file: bytes) -> ByteBpe:
    """Encoder for the content of a rank file: base64 token and rank per line."""
    pairs = (line.split() for line in ranks_file.splitlines() if line.strip())
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in pairs})


def _chunks(texts: list[str]):
    """Runs of texts of about CHUNK_CHARS characters; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > CHUNK_CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode_texts(df: DataFrame, ranks_file: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text of ``df``.

    Returns one row per input row: the id column, ``ids`` (token ids packed as
    little-endian unsigned 32-bit integers) and ``offsets`` (start byte of each
    token, packed as 64-bit integers).  A null or empty text has no tokens.
    Null and repeated ids are carried along; other columns are not read.
    """
    def run(batches):
        bpe = load_bpe(ranks_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            done = 0
            for part in _chunks(texts):
                ids = bpe.encode(part)
                yield pa.record_batch([batch.column(0).slice(done, len(part)), pa.array(ids, pa.binary()),
                                       pa.array(map(bpe.offsets, ids), pa.binary())], names)
                done += len(part)

    names = ["id", "ids", "offsets"]
    source = df.select(df[id_col].alias("id"), df[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    encoded = source.mapInArrow(run, f"id {kind}, ids binary, offsets binary")
    return encoded.withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks_file: bytes, id_col: str = "doc_id") -> DataFrame:
    """Decode rows of ``encode_texts``: id column, ``ids`` and ``decoded`` bytes."""
    def run(batches):
        bpe = load_bpe(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                decoded = [bpe.decode(i.as_py(), o.as_py()) for i, o in zip(part.column(1), part.column(2))]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(decoded, pa.binary())], names)

    names = ["id", "ids", "decoded"]
    source = encoded.select(encoded[id_col].alias("id"), "ids", "offsets")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_col)
