"""Phrases whose words belong together, from exact counts of all word sequences.

Every shard of the texts becomes weighted acyclic automata: its word sequences
in sorted order are paths from the start, and the weight of a state is how often
the path to it occurs.  The automata are cut into ranges of the hash of a path's
first two words, so neither a frequent word nor a frequent first word fills a
range, and those of one range are united and their weights added up.  The
frequent phrases are then composed with the counts of their parts.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tablewash.tables import materialize

LONGEST = 3
MIN_COUNT = 10
#: A phrase goes if a longer one makes up this percentage of its occurrences.
MOSTLY = 50
#: Words of a shard; texts are added to it until it has so many.
SHARD_WORDS = 1 << 21
#: States that wait to be united with a range's automaton, at least.
PENDING = 1 << 18
WORD = np.int64(32)  # bits of a word's number in a state's key

_ENDS = bytes.maketrans(b",;:!?\n\x0b\f\r", b"." * 9)
SLICE = "lang string, part int, words binary, levels binary, sizes array<int>"


def pieces(text: str | None) -> list[bytes]:
    """Words of a text in lower case (A to Z only), with a full stop after every piece."""
    return ((text or "").encode("utf-8", "surrogatepass").lower().translate(_ENDS) + b".").replace(b".", b" . ").split()


class Automaton:
    """Counts of word sequences up to LONGEST words.

    ``levels[k]`` has the sequences of k + 1 words in sorted order: an array of
    keys and one of weights.  A key is the place of the state the last word
    leads on from (for the second word, the first word's number) and the
    number of the last word.
    """

    def __init__(self, words: list[bytes], levels: list[tuple[np.ndarray, np.ndarray]]):
        self.words, self.levels = words, levels

    @classmethod
    def of_shard(cls, words: list[bytes], text: np.ndarray) -> Automaton:
        """The automaton of a text of word numbers, where 0 ends a piece."""
        levels, state, inside = [], np.zeros(len(text), np.int64), np.ones(len(text), bool)
        for k in range(LONGEST):
            last = text[k:]
            n = len(last)
            inside = inside[:n] & (last > 0)
            at = np.flatnonzero(inside)
            keys, place, weights = np.unique(state[at] << WORD | last[at], return_inverse=True, return_counts=True)
            levels.append((keys, weights))
            state = np.zeros(n, np.int64)
            state[at] = place if k else last[at]
        return cls(words, levels)

    def slices(self, parts: int):
        """The automaton in ``parts`` ranges of the first two words' hash, as rows without a language."""
        hashes = np.fromiter(map(crc32, self.words), np.uint64, len(self.words))

        def part_of(first, second):
            mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
            return ((mixed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)

        low = (1 << WORD) - 1
        ranges = [part_of(hashes[self.levels[0][0]], np.uint64(0))]
        keys = self.levels[1][0]
        ranges.append(part_of(hashes[keys >> WORD], hashes[keys & low]))
        for keys, _ in self.levels[2:]:
            ranges.append(ranges[-1][keys >> WORD])
        order = [np.argsort(r, kind="stable") for r in ranges]
        cuts = [np.searchsorted(r[o], np.arange(parts + 1)) for r, o in zip(ranges, order)]
        for part in range(parts):
            chosen = [o[c[part]:c[part + 1]] for o, c in zip(order, cuts)]
            if not any(map(len, chosen)):
                continue
            parents, lasts = [], []
            for k, (own, (keys, _)) in enumerate(zip(chosen, self.levels)):
                parent = keys[own] >> WORD
                parents.append(np.searchsorted(chosen[k - 1], parent) if k > 1 else parent)
                lasts.append(keys[own] & low)
            used, number = np.unique(np.concatenate([parents[1], *lasts]), return_inverse=True)
            number = np.split(number, np.cumsum([len(parents[1]), *map(len, lasts)])[:-1])
            parents[1], lasts = number[0], number[1:]
            weights = [w[own] for own, (_, w) in zip(chosen, self.levels)]
            yield (part, b" ".join([self.words[i] for i in used]),
                   np.concatenate([*parents, *lasts, *weights]).astype(np.uint32).tobytes(), [len(c) for c in chosen])


class Union:
    """Automata of one range, united; the sum of all weights is exact."""

    def __init__(self):
        self.number = defaultdict(count().__next__)
        self.levels = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(LONGEST)]
        self.waiting, self.states = [], 0

    def add(self, words: bytes, levels: bytes, sizes: list[int]) -> None:
        number = np.fromiter(map(self.number.__getitem__, words.split(b" ")), np.uint32)
        values = np.split(np.frombuffer(levels, np.uint32), np.cumsum(sizes * 3)[:-1])
        parents, lasts, weights = values[:LONGEST], values[LONGEST:2 * LONGEST], values[2 * LONGEST:]
        parents[1] = number[parents[1]]
        self.waiting.append([(p, number[w], n) for p, w, n in zip(parents, lasts, weights)])
        self.states += sum(sizes)
        if self.states > max(PENDING, sum(len(keys) for keys, _ in self.levels)):
            self.unite()

    def unite(self) -> None:
        """Merge what waits, level by level; equal paths become one state."""
        low = (1 << WORD) - 1
        automata = [[(keys >> WORD, keys & low, n) for keys, n in self.levels], *self.waiting]
        places: list[np.ndarray] = []
        for k in range(LONGEST):
            if k > 1:
                parents = np.concatenate([moved[a[k][0]] for moved, a in zip(places, automata)])
            else:
                parents = np.concatenate([a[k][0] for a in automata])
            keys, place = np.unique(parents << WORD | np.concatenate([a[k][1] for a in automata]), return_inverse=True)
            weights = np.zeros(len(keys), np.int64)
            np.add.at(weights, place, np.concatenate([a[k][2] for a in automata]))
            self.levels[k] = keys, weights
            places = np.split(place, np.cumsum([len(a[k][0]) for a in automata])[:-1])
        self.waiting, self.states = [], 0

    def frequent(self, least: int):
        """Phrase and count of every path of weight ``least`` or more, and the number of words in all."""
        self.unite()
        words, low = list(self.number), (1 << WORD) - 1
        above: dict[int, bytes] = {}
        for k, (keys, weights) in enumerate(self.levels):
            often = np.flatnonzero(weights >= least)
            paths = {}
            for at, parent, last, n in zip(often.tolist(), (keys[often] >> WORD).tolist(), (keys[often] & low).tolist(),
                                           weights[often].tolist()):
                start = b"" if k == 0 else (words[parent] if k == 1 else above[parent]) + b" "
                paths[at] = start + words[last]
                yield paths[at], k + 1, n
            above = paths
        yield None, 0, int(self.levels[0][1].sum())


def phrase_counts(df: DataFrame, lang: str = "lang", text: str = "text", least: int = MIN_COUNT,
                  parts: int | None = None) -> DataFrame:
    """Phrases of up to LONGEST words that occur ``least`` times or more in a language.

    Columns ``lang``, ``phrase`` (words joined by a blank), ``length`` in words and
    ``n``; a null phrase of length 0 has a share of the language's number of words.
    ``parts`` is the number of ranges, by default that of shuffle partitions.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def shards(batches):
        texts, numbers, words, size = defaultdict(list), defaultdict(lambda: defaultdict(count().__next__)), {}, 0

        def cut():
            for name, own in texts.items():
                automaton = Automaton.of_shard(list(numbers[name]), np.concatenate(own))
                for part, words, levels, sizes in automaton.slices(parts):  # one at a time, as they are large
                    yield pa.record_batch([pa.array([name], pa.string()), pa.array([part], pa.int32()),
                                           pa.array([words], pa.binary()), pa.array([levels], pa.binary()),
                                           pa.array([sizes], pa.list_(pa.int32()))],
                                          ["lang", "part", "words", "levels", "sizes"])

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                number = numbers[name]
                number[b"."]  # the first word of a shard, with number 0
                texts[name].append(np.fromiter(map(number.__getitem__, pieces(value.as_py())), np.int64))
                size += len(texts[name][-1])
                if size >= SHARD_WORDS:
                    yield from cut()
                    texts.clear()
                    numbers.clear()
                    size = 0
        yield from cut()

    def unite(batches):
        current, union = None, None
        for batch in batches:
            for i in range(batch.num_rows):  # one at a time, as they are large
                row, = batch.slice(i, 1).to_pylist()
                if (row["lang"], row["part"]) != current:
                    if union:
                        yield counted(current[0], union)
                    current, union = (row["lang"], row["part"]), Union()
                union.add(row["words"], row["levels"], row["sizes"])
        if union:
            yield counted(current[0], union)

    def counted(name, union):
        phrases, lengths, counts = zip(*union.frequent(least))
        phrases = [None if p is None else p.decode("utf-8", "surrogatepass") for p in phrases]
        return pa.record_batch([pa.array([name] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                                pa.array(lengths, pa.int32()), pa.array(counts, pa.int64())],
                               ["lang", "phrase", "length", "n"])

    named = df.select(F.coalesce(df[lang].cast("string"), F.lit("und")).alias("lang"), df[text].cast("string"))
    return named.mapInArrow(shards, SLICE).repartition(parts, "lang", "part").sortWithinPartitions("lang", "part") \
        .mapInArrow(unite, "lang string, phrase string, length int, n long")


def collocations(counts: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of every language by how much more often their words meet than by chance.

    ``counts`` comes from ``phrase_counts``.  A phrase of count ``a`` is cut in
    two wherever possible; with ``l`` and ``r`` the counts of the parts, the least
    ``a * a / (l * r)``, in millionths rounded down, is its score, and the
    earliest such cut counts.  Phrases that mostly occur inside a longer one
    are left out.  ``n`` is the number of words of the language.
    """
    words = F.split("phrase", " ")

    def part(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("lang", "phrase", "length", "a", "words",
                          F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    asked = cuts.select("lang", "phrase", "a", "cut", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), part(F.lit(1), F.col("cut")).alias("part")),
        F.struct(F.lit(False).alias("left"), part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("part")))).alias("x")) \
        .select("lang", "phrase", "a", "cut", "x.*")
    composed = asked.join(counts.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
    parts = composed.groupBy("lang", "phrase", "a", "cut").agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"),
                                                               F.max(F.when(~F.col("left"), F.col("n"))).alias("r"))
    score = F.expr("1000000 * cast(a as decimal(16,0)) * a div (cast(l as decimal(19,0)) * r)")
    scored = parts.withColumn("score", score).groupBy("lang", "phrase", "a") \
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    start = F.explode(F.sequence(F.lit(1), F.col("length") - F.col("inner") + 1))
    inside = phrases.where("length > 2").withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("length") - 1))) \
        .withColumn("start", start).groupBy("lang", part(F.col("start"), F.col("inner")).alias("phrase")) \
        .agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < MOSTLY * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.where("length = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                             "best.l", "best.r", "n", F.col("best.score").cast("long").alias("score"))


def find_collocations(df: DataFrame, top: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` collocations of every language of ``df``; see ``phrase_counts`` and ``collocations``.

    Texts are taken apart at ``.,;:!?`` and line breaks, and no phrase spans two
    pieces.  A null language is ``und``, a null text has no words.  Repeated
    rows count each time.
    """
    return collocations(materialize(phrase_counts(df, lang, text)), top)
