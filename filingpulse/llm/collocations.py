"""Phrase collocations: word pairs and triples that stand together more often than their parts suggest.

Every task puts the phrases of its texts in order and builds weighted acyclic
automata of them: arcs for the words that may follow a prefix, with the counts
of the phrases that end there. The empty phrase counts all words. There is one
automaton for each range of prefixes, so that those of one range can be united,
adding up weights. Candidates then look up their parts in the united counts.

Most phrases of a corpus are rare, and holding them all in automata would cost
far more than the result. So words and pairs are first counted by 42-bit
fingerprints, and those found often enough mark a bit in a table of fixed size;
then triples made of marked pairs. Only phrases marked with all their parts get
into an automaton. Chance marks let some rare ones through, which their exact
counts sort out later.

Letters A-Z are lower-cased. Texts are cut into pieces at ``.,;:!?`` and line
ends, pieces into words at spaces and tabs. A null text is an empty one, and a
null language is ``und``. Other columns, null or repeated ids do not matter:
every row counts. Languages without a frequent phrase give no rows.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingpulse.llm.text_arrays import Texts, byte_table, find_words, hashes, mix, slices
from filingpulse.session import run_folder
from filingpulse.sources.tables import table_path

MIN_COUNT = 10
LONGEST = 3
#: A shorter phrase is dropped if a longer one holds this share, in percent, of its occurrences.
CONTAINED_PERCENT = 50
TOP = 2000
UNKNOWN_LANGUAGE = "und"

#: The table of frequent fingerprints has 2**27 bits, 16 MB.
TABLE_BITS = 27
#: Fingerprints are first counted by their first 42 bits: 10 for the range, 32 within it.
RANGE_BITS = 10
#: Fingerprints, and counted phrases, that a task holds before it passes them on.
MOST_HELD = 1 << 20
MOST_PHRASES = 1 << 19
#: Bytes of text worked on at once.
SLICE_BYTES = 1 << 18

_SEPARATOR = byte_table((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_PIECE_WORD = ~(_SEPARATOR | byte_table((0x20, 0x20), (0x09, 0x09)))


@dataclass(frozen=True)
class CountAutomaton:
    """An acyclic automaton that maps phrases to counts, as arrays.

    ``words[d]`` and ``counts[d]`` hold the arcs for the words at depth d, each
    with the count of the phrase that ends there. The arcs that may follow arc i
    are those from ``begins[d][i]`` to ``begins[d][i + 1]`` one depth further down.
    ``total`` is the count of the empty phrase. Words are fingerprints; a phrase
    is a row of three with 0 for missing words.
    """

    total: int
    words: list[np.ndarray]
    counts: list[np.ndarray]
    begins: list[np.ndarray]

    @classmethod
    def of(cls, phrases: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """The automaton of distinct phrases in order."""
        total = int(counts[0]) if len(phrases) and not phrases[0].any() else 0
        new = np.ones(len(phrases), bool)
        new[1:] = False
        words, weights, begins = [], [], []
        before = None
        for depth in range(LONGEST):
            word = phrases[:, depth]
            new[1:] |= word[1:] != word[:-1]
            arcs = np.flatnonzero(new & (word != 0))
            # The phrase that ends at an arc comes before all that go on from it.
            ends = phrases[arcs, depth + 1] == 0 if depth + 1 < LONGEST else np.ones(len(arcs), bool)
            words.append(word[arcs])
            weights.append(np.where(ends, counts[arcs], 0))
            if before is not None:
                begins.append(np.append(np.searchsorted(arcs, before), len(arcs)))
            before = arcs
        return cls(total, words, weights, begins)

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases with a count, and the counts."""
        rows = [np.zeros((1, LONGEST), np.uint64)]
        prefix = rows[0]
        counts = [np.array([self.total])]
        for depth, (words, weights) in enumerate(zip(self.words, self.counts, strict=True)):
            follows = np.diff(self.begins[depth - 1]) if depth else len(words)
            prefix = np.repeat(prefix, follows, axis=0)
            prefix[:, depth] = words
            rows.append(prefix)
            counts.append(weights)
        every, n = np.concatenate(rows), np.concatenate(counts)
        return every[n > 0], n[n > 0]


    def stored(self) -> bytes:
        """In few bytes: a word stands as its place in a list of the distinct ones."""
        names, places = np.unique(np.concatenate(self.words), return_inverse=True)
        follows = [_short(np.diff(begins)) for begins in self.begins]
        sizes = [len(words) for words in self.words]
        return pickle.dumps((self.total, sizes, names.tobytes(), _short(places), _short(np.concatenate(self.counts)), follows))

    @classmethod
    def restored(cls, held: bytes) -> CountAutomaton:
        total, sizes, names, places, counts, follows = pickle.loads(held)
        ends = np.cumsum(sizes)[:-1]
        words = np.frombuffer(names, np.uint64)[_long(places)]
        return cls(total, np.split(words, ends), np.split(_long(counts), ends), [np.append(0, np.cumsum(_long(n))) for n in follows])


def _short(numbers: np.ndarray) -> tuple[str, bytes]:
    """Numbers from 0 in the shortest type that holds them all."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return kind.char, numbers.astype(kind).tobytes()


def _long(held: tuple[str, bytes]) -> np.ndarray:
    kind, content = held
    return np.frombuffer(content, kind).astype(np.int64)


def summed(groups: list[np.ndarray], phrases: np.ndarray, counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Put phrases in order within groups, and add up the counts of equal ones."""
    order = np.lexsort((*phrases.T[::-1], *groups[::-1]))
    groups, phrases = [group[order] for group in groups], phrases[order]
    new = np.ones(len(order), bool)
    new[1:] = (phrases[1:] != phrases[:-1]).any(axis=1)
    for group in groups:
        new[1:] |= group[1:] != group[:-1]
    first = np.flatnonzero(new)
    return [group[first] for group in groups], phrases[first], np.add.reduceat(counts[order], first)


class Grams:
    """Words, pairs and triples within the pieces of some texts.

    ``at[n - 1]`` holds the first word of each phrase of n words, ``keys[n - 1]``
    its fingerprint, which differs between languages.
    """

    def __init__(self, texts: Texts, languages: list[str]):
        self.data = texts.data
        self.words = find_words(texts, _PIECE_WORD)
        self.text = self.words.text
        start, end = self.words.start, self.words.end
        self.plain = hashes(texts.sums(lower=True), start, end)
        language = np.array([zlib.crc32(name.encode()) for name in languages], np.uint64)[self.text]
        separators = np.zeros(len(texts.data) + 1, np.int64)
        np.cumsum(_SEPARATOR[texts.data], out=separators[1:])
        follows = (separators[start[1:]] == separators[end[:-1]]) & (self.text[1:] == self.text[:-1])
        self.at = [np.arange(len(start)), np.flatnonzero(follows), np.flatnonzero(follows[:-1] & follows[1:])]
        self.keys = []
        for n, at in enumerate(self.at, start=1):
            value = language[at]
            for i in range(n):
                value = mix(value * np.uint64(3) + self.plain[at + i])
            self.keys.append(value)

    def phrases(self, n: int, places: np.ndarray) -> np.ndarray:
        """The phrases of ``n`` words that begin with the given words, as rows of fingerprints."""
        rows = np.zeros((len(places), LONGEST), np.uint64)
        for i in range(n):
            rows[:, i] = self.plain[places + i]
        return rows

    def word(self, place: int) -> str:
        return self.data[self.words.start[place] : self.words.end[place]].tobytes().lower().decode()


def _grams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], Grams]]:
    """Languages and grams of batches with ``text`` and ``lang``, some texts at a time."""
    for rows, texts in slices(batches, SLICE_BYTES):
        languages = pc.fill_null(rows.column("lang"), UNKNOWN_LANGUAGE).to_pylist()
        yield languages, Grams(texts, languages)


def key_counts(held: list[np.ndarray]) -> pa.RecordBatch:
    """Count fingerprints: a row for each range, with those in it and their counts.

    Counts end at ``MIN_COUNT``, as no more needs to be known.
    """
    keys, n = np.unique(np.concatenate(held) >> np.uint64(32 - RANGE_BITS), return_counts=True)
    parts = keys >> np.uint64(32)
    first = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[: len(keys)])
    edges = np.append(first, len(keys)).astype(np.int32)
    columns = [pa.array(parts[first].astype(np.int32))]
    for values in (keys.astype(np.uint32), np.minimum(n, MIN_COUNT).astype(np.uint8)):
        columns.append(pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges * np.int32(values.itemsize)), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts"])


def _often(key: tuple, group: pa.Table) -> pa.Table:
    """The fingerprints of one range that have enough occurrences, without their last bits."""
    keys, n = (np.frombuffer(b"".join(group.column(name).to_pylist()), kind) for name, kind in (("keys", np.uint32), ("counts", np.uint8)))
    both = keys.astype(np.uint64) << np.uint64(8) | n
    both.sort()
    keys = both >> np.uint64(8)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    often = keys[first][np.add.reduceat((both & np.uint64(0xFF)).astype(np.int64), first) >= MIN_COUNT]
    value = (np.uint64(key[0].as_py() << 32) | often) << np.uint64(32 - RANGE_BITS)
    return pa.table([pa.array(value.view(np.int64))], ["key"])


def _marks(keys: DataFrame) -> np.ndarray:
    """A table of bits, marked for each value of ``key``."""
    slot = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    marks = keys.groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()  # up to 2**21 rows
    table = np.zeros(1 << TABLE_BITS - 6, np.uint64)
    table[marks["place"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return table


def _frequent_keys(texts: DataFrame, chosen: Callable[[Grams], list[np.ndarray]]) -> DataFrame:
    """The chosen fingerprints with at least ``MIN_COUNT`` occurrences, and few that share their first bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for _, grams in _grams(batches):
            held += chosen(grams)
            if sum(map(len, held)) >= MOST_HELD:
                batch, held = key_counts(held), []
                yield batch
        if sum(map(len, held)):
            yield key_counts(held)

    counted = texts.mapInArrow(count, "part int, keys binary, counts binary")
    return counted.groupBy("part").applyInArrow(_often, "key long")


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - TABLE_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _with_frequent_parts(table: np.ndarray, grams: Grams) -> list[np.ndarray]:
    """Which words and pairs are marked, with all their words, and which triples have two such pairs."""
    words, pairs = (_marked(table, keys) for keys in grams.keys[:2])
    pairs &= words[grams.at[1]] & words[grams.at[1] + 1]
    pair_at = np.zeros(len(words) + 1, bool)
    pair_at[grams.at[1]] = pairs
    return [words, pairs, pair_at[grams.at[2]] & pair_at[grams.at[2] + 1]]


def _frequent(table: np.ndarray, grams: Grams) -> list[np.ndarray]:
    """Which words, pairs and triples are marked, with all their parts."""
    words, pairs, triples = _with_frequent_parts(table, grams)
    return [words, pairs, triples & _marked(table, grams.keys[2])]


def frequent_table(texts: DataFrame) -> np.ndarray:
    """Marks of frequent words and pairs, then of frequent triples among those made of them."""
    table = _marks(_frequent_keys(texts, lambda grams: grams.keys[:2]))
    shared = texts.sparkSession.sparkContext.broadcast(table)
    triples = _frequent_keys(texts, lambda grams: [grams.keys[2][_with_frequent_parts(shared.value, grams)[2]]])
    return table | _marks(triples)


def prefix_range(phrases: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each phrase's first two words."""
    return (mix(phrases[:, 0] * np.uint64(3) + phrases[:, 1]) % np.uint64(ranges)).astype(np.int64)


def _counted_phrases(table: np.ndarray, languages: np.ndarray, grams: Grams) -> Iterator[tuple[np.ndarray, ...]]:
    """``(language, phrases, counts)`` of the frequent phrases in some texts; ``languages`` numbers each text's."""
    yield languages, np.zeros((len(languages), LONGEST), np.uint64), grams.words.counts
    for n, kept in enumerate(_frequent(table, grams), start=1):
        _, first, times = np.unique(grams.keys[n - 1][kept], return_index=True, return_counts=True)
        places = grams.at[n - 1][kept][first]
        yield languages[grams.text[places]], grams.phrases(n, places), times


def _automata(names: list[str], held: list[tuple[np.ndarray, ...]], ranges: int) -> pa.RecordBatch:
    """One automaton for each language and prefix range of the held phrases."""
    language, phrases, counts = map(np.concatenate, zip(*held, strict=True))
    (language, part), phrases, counts = summed([language, prefix_range(phrases, ranges)], phrases, counts)
    edges = np.flatnonzero(np.append(True, (np.diff(language) != 0) | (np.diff(part) != 0)))
    rows = [
        (names[language[a]], part[a], CountAutomaton.of(phrases[a:b], counts[a:b]).stored())
        for a, b in zip(edges, [*edges[1:], len(counts)], strict=True)
    ]
    kinds = (pa.string(), pa.int32(), pa.binary())
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "part", "automaton"])


def _united(key: tuple, group: pa.Table) -> pa.Table:
    """Add up the automata of one range: its phrases with enough occurrences."""
    automata = (CountAutomaton.restored(held.as_py()).phrases() for held in group.column("automaton"))
    phrases, counts = map(np.concatenate, zip(*automata, strict=True))
    _, phrases, counts = summed([], phrases, counts)
    kept = (counts >= MIN_COUNT) | ~phrases.any(axis=1)
    phrases, counts = phrases[kept], counts[kept]
    ends = np.append(0, np.cumsum((phrases != 0).sum(axis=1))).astype(np.int32)
    words = pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases[phrases != 0].view(np.int64)))
    return pa.table([pa.array([key[0].as_py()] * len(counts), pa.string()), words, pa.array(counts)], ["lang", "phrase", "n"])


def phrase_counts(texts: DataFrame) -> DataFrame:
    """``(lang, phrase, n)``: the count of every phrase of up to three words with 10 occurrences or more.

    A phrase is an array of word fingerprints. The empty one counts all words of
    its language.
    """
    spark = texts.sparkSession
    table = spark.sparkContext.broadcast(frequent_table(texts))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        held: list[tuple[np.ndarray, ...]] = []
        for languages, grams in _grams(batches):
            numbered = np.array([numbers.setdefault(name, len(numbers)) for name in languages])
            held += _counted_phrases(table.value, numbered, grams)
            if sum(len(counts) for _, _, counts in held) >= MOST_PHRASES:
                batch, held = _automata(list(numbers), held, ranges), []
                yield batch
        if held:
            yield _automata(list(numbers), held, ranges)

    automata = texts.mapInArrow(build, "lang string, part int, automaton binary")
    return automata.groupBy("lang", "part").applyInArrow(_united, "lang string, phrase array<long>, n long")


def scored_cuts(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` of each candidate at its lowest-scoring cut.

    The parts are as frequent as the phrase at least, so that all are found. A
    word may be part of very many phrases; both sides of the joins are plain
    rows, so that adaptive execution can split it.
    """
    phrase, k = F.col("phrase"), F.col("k")
    cuts = (
        counts.where(F.size("phrase") > 1)
        .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
        .select("*", F.slice(phrase, F.lit(1), k).alias("first"), F.slice(phrase, k + 1, F.size(phrase) - k).alias("rest"))
    )
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    wide = "CAST({} AS DECIMAL(19, 0))"
    score = F.expr(
        f"CAST(1000000 * ({wide.format('a')} * a) AS DECIMAL(38, 0)) DIV CAST({wide.format('l')} * r AS DECIMAL(38, 0))"
    )
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (
        cuts.join(firsts, ["lang", "first"])
        .join(rests, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(lowest)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def without_contained(scored: DataFrame) -> DataFrame:
    """Drop pairs that stand inside a triple for half of their occurrences or more."""
    inner = F.array(F.slice("phrase", 1, 2), F.slice("phrase", 2, 2))
    triples = scored.where(F.size("phrase") == LONGEST)
    most = (
        triples.select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("held"))
        .groupBy("lang", "phrase")
        .agg(F.max("held").alias("held"))
    )
    kept = F.col("held").isNull() | (100 * F.col("held") < CONTAINED_PERCENT * F.col("a"))
    return scored.join(most, ["lang", "phrase"], "left").where(kept).drop("held")


def _spelled(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, text)``: phrases in words. Each word is looked up where it stands in the texts."""
    keys = phrases.select(F.explode("phrase").alias("key")).distinct()
    table = texts.sparkSession.sparkContext.broadcast(_marks(keys))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, grams in _grams(batches):
            places = np.flatnonzero(_marked(table.value, grams.plain))
            found, first = np.unique(grams.plain[places].view(np.int64), return_index=True)
            new = [(key, grams.word(place)) for key, place in zip(found.tolist(), places[first]) if key not in seen]
            if new:
                seen.update(key for key, _ in new)
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*new)], ["key", "word"])

    words = texts.mapInArrow(find, "key long, word string").groupBy("key").agg(F.min("word").alias("word"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "word")))
    return (
        phrases.select("lang", "phrase", F.posexplode("phrase").alias("place", "key"))
        .join(words, "key")
        .groupBy("lang", "phrase")
        .agg(F.array_join(in_order["word"], " ").alias("text"))
    )


def collocations(documents: DataFrame, top: int = TOP) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    ``a`` is the count of the phrase, ``l`` and ``r`` those of its parts at the
    cut with the lowest score, and ``n`` the number of words of the language.
    """
    spark = documents.sparkSession
    texts = documents.select("text", "lang")
    path = run_folder(spark, "collocations")
    phrase_counts(texts).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Ties at the last place stay until their words are known.
    leading = without_contained(scored_cuts(counts)).withColumn("rank", F.rank().over(best_first)).where(F.col("rank") <= top)
    leading.drop("rank").write.parquet(f"{path}/leading")
    leading = spark.read.parquet(f"{path}/leading")

    totals = counts.where(F.size("phrase") == 0).select("lang", "n")  # one row for each language
    by_text = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return (
        leading.join(_spelled(texts, leading), ["lang", "phrase"])
        .withColumn("rank", F.row_number().over(by_text).cast("long"))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
    )


def mine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading collocations of all documents."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")))
