"""Phrases whose words stand together more often than apart, counted with tries.

Phrases that may be frequent are found length by length. A phrase can only reach the
least count if both phrases one word shorter inside it do, so only places where they
may are looked at, and these are counted in a table of fixed size, in which several
phrases can share a number. The counts are therefore upper bounds, and no frequent
phrase is missed. Each task puts the phrases left in a stretch of its texts into a
double-array trie. Every place of the stretch walks down the trie at the same time, word
by word, and the states reached are counted. The sums over all stretches are the exact
numbers of occurrences, after one pass over the texts whatever the number of phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.llm.batches import LOWER, Words, byte_table, mix, text_slices
from adcredit.llm.bitmaps import holds
from adcredit.llm.storage import saved

SLOT_BITS = 26
"""The table of upper bounds has 2**26 numbers. Texts too large for it only give more phrases to count."""
PART_SLOTS = 1 << 16
"""Numbers of the table that are added up together."""
COUNTING_TASKS = 64
"""Tasks that add up the table, each a few parts."""
TRIE_PHRASES = 1_000_000
"""A stretch of texts ends when its words and the phrases of its trie are more than this together."""
BATCH_ROWS = 1 << 16
"""Most phrases that are passed on at once."""
SHARES = 256
"""Shares of a language's phrases that are ranked apart first."""
DIGIT = 11
"""A word's number is followed in two steps of so many bits."""
NO_LANGUAGE = "und"

_ENDS = {0x2E, 0x2C, 0x3B, 0x3A, 0x21, 0x3F, *range(0x0A, 0x0E)}
WORD_BYTES = byte_table({0x20, 0x09, *_ENDS}, inside=False)
PIECE_ENDS = byte_table(_ENDS)


def longer_key(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of a phrase with one more word."""
    return mix(phrase * np.uint64(3) + word)


class LanguageWords(Words):
    """Words of texts with a hash that also depends on the text's language, and whether the next word is in the same piece."""

    def __init__(self, texts, languages: list[str]):
        super().__init__(texts, WORD_BYTES)
        salts = {name: np.uint64(int.from_bytes(blake2b(name.encode(), digest_size=8).digest())) for name in set(languages)}
        salt = np.array([salts[name] for name in languages], np.uint64)
        self.keys = mix(self.hashes()[0] ^ np.repeat(salt, self.counts))
        piece = np.concatenate([[0], np.cumsum(PIECE_ENDS[texts.data], dtype=np.int32)])[self.start]
        self.joined = np.zeros(len(piece), bool)
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (np.diff(self.row) == 0)

    def phrases(self, filters: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Keys of the phrases that start at each word, and which may be frequent: for one word, two words and so on.

        A phrase one word longer than there are filters comes last, judged by its parts alone.
        """
        keys, able, found = self.keys, np.ones(len(self.keys), bool), []
        for known in filters:
            able = able & holds(known, (keys & _SLOTS).view(np.int64))
            found.append((keys, able))
            longer, after = np.zeros_like(able), self.keys[len(found) :]
            longer[:-1] = able[:-1] & able[1:] & (self.joined[:-1] if len(found) == 1 else True)
            following = np.zeros_like(keys)
            following[: len(after)] = longer_key(keys[: len(after)], after)
            keys, able = following, longer
        return [*found, (keys, able)]


_SLOTS = np.uint64((1 << SLOT_BITS) - 1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[LanguageWords, list[str]]]:
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for texts in text_slices(batch.column("text")):
            own = languages[texts.first : texts.first + texts.rows]
            yield LanguageWords(texts, own), own


def _filter(texts: DataFrame, shorter: list[np.ndarray], least: int) -> np.ndarray:
    """One bit for each number of the table: whether phrases one word longer than `shorter` knows reach `least` there.

    Each task counts in the whole table, up to `least`, and passes on the numbers above zero part by part, as
    packed arrays. The parts are added up apart from each other.
    """
    kind = np.min_scalar_type(least)

    def count(batches):
        table = np.zeros(1 << SLOT_BITS, kind)
        for words, _ in _slices(batches):
            keys, able = words.phrases(shorter)[-1]
            slots, places = np.unique(keys[able] & _SLOTS, return_counts=True)
            table[slots] = np.minimum(table[slots] + places, least)
        for part in range(len(table) // PART_SLOTS):
            own = table[part * PART_SLOTS : (part + 1) * PART_SLOTS]
            slots = np.flatnonzero(own)
            if len(slots):
                yield pa.RecordBatch.from_pydict({"part": [part], "slots": [slots.astype(np.uint16).tobytes()], "places": [own[slots].tobytes()]})

    def reach(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, slots, places in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                sums.setdefault(part, np.zeros(PART_SLOTS, np.int64))[np.frombuffer(slots, np.uint16)] += np.frombuffer(places, kind)
        for part, places in sums.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(places >= least, bitorder="little").tobytes()]})

    counts = texts.mapInArrow(count, "part long, slots binary, places binary").repartition(COUNTING_TASKS, "part")
    table = np.zeros(((1 << SLOT_BITS) // PART_SLOTS, PART_SLOTS >> 3), np.uint8)
    for part, bits in counts.mapInArrow(reach, "part long, bits binary").collect():  # bounded by the size of the table
        table[part] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _word_texts(words: LanguageWords, at: np.ndarray) -> pa.Array:
    """The lower-cased bytes of some words."""
    sizes = words.stop[at] - words.start[at]
    ends = np.cumsum(sizes)
    source = np.repeat(words.start[at] - (ends - sizes), sizes) + np.arange(sizes.sum())
    limits = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(limits), pa.py_buffer(LOWER[words.texts.data[source]]))


@dataclass
class Trie:
    """A double-array trie over word numbers of two digits each.

    The child of state s by digit d is state base[s] + d, if owner[base[s] + d] is s.
    """

    words: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    keys: np.ndarray
    states: np.ndarray
    """The state of each phrase in `keys`."""

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number; one more than the last number for others."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words))

    def step(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The states after one more word, -1 where there is none."""
        known = (states >= 0) & (numbers < len(self.words))
        states = np.where(known, states, 0)
        for digit in (numbers >> DIGIT, numbers & ((1 << DIGIT) - 1)):
            found = self.base[states] + np.where(known, digit, 0)
            known &= self.owner[found] == states
            states = np.where(known, found, 0)
        return np.where(known, states, -1)


def build_trie(keys: np.ndarray, parents: np.ndarray, words: np.ndarray) -> Trie:
    """A trie of phrases given by key, the key of all words but the last (0: none), and that word's key."""
    vocabulary = np.unique(words)
    number = np.searchsorted(vocabulary, words)
    order = np.argsort(keys)
    place = np.searchsorted(keys, parents, sorter=order)
    parent = np.where(parents == 0, 0, order[np.minimum(place, len(keys) - 1)] + 1)
    del order, place
    # Node 0 is the root, then come the phrases, then the first digits of their last words.
    halves, half = np.unique(parent * (1 << 32) + (number >> DIGIT), return_inverse=True)
    above = np.concatenate([[-1], half + len(keys) + 1, halves >> 32])
    digit = np.concatenate([[0], number & ((1 << DIGIT) - 1), halves & 0xFFFFFFFF])
    states, base, size = _arrange(above, digit)
    owner, shifts = np.full(size, -1, np.int32), np.zeros(size, np.int32)
    owner[states[1:]] = states[above[1:]]
    shifts[states] = base
    return Trie(vocabulary, shifts, owner, keys, states[1 : len(keys) + 1].astype(np.int32))


def _arrange(above: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """A state for each node, such that the children of one lie at its base plus their digits.

    Nodes of many children get ranges of their own. Those of a few try random places
    in the gaps and behind; those of a single child fill the gaps left.
    """
    count, width = len(above), 1 << DIGIT
    order = np.lexsort((digit, above))[1:]
    limits = np.searchsorted(above[order], np.arange(count + 1))
    children, base, states = np.diff(limits), np.zeros(count, np.int64), np.zeros(count, np.int64)
    wide = np.flatnonzero(children > 7)
    low, high = digit[order[limits[wide]]], digit[order[limits[wide + 1] - 1]]
    ends = np.cumsum(high - low + 1) + width
    base[wide] = ends - high - 1
    size = int(ends[-1] if len(ends) else width)
    placed = np.isin(above[order], wide)
    states[order[placed]] = base[above[order[placed]]] + digit[order[placed]]
    few = (children > 1) & (children < 8)
    single = np.flatnonzero(children == 1)
    taken = np.zeros(size + max(2 * int(children[few].sum()), len(single)) + 2 * width, bool)
    taken[:width] = True
    taken[states[order[placed]]] = True
    random, left = np.random.default_rng(0), np.flatnonzero(few)
    while len(left):
        tried = np.repeat(left, children[left])
        own = order[np.repeat(limits[left], children[left]) + np.arange(len(tried)) - np.repeat(np.cumsum(children[left]) - children[left], children[left])]
        base[left] = random.integers(1, len(taken) - width, len(left))
        spots = base[tried] + digit[own]
        _, at, times = np.unique(spots, return_inverse=True, return_counts=True)
        failed = np.unique(tried[taken[spots] | (times[at] > 1)])
        fits = ~np.isin(tried, failed)
        states[own[fits]], taken[spots[fits]] = spots[fits], True
        left = failed
    own, gaps = order[limits[single]], np.flatnonzero(~taken)[: len(single)]
    states[own], base[single] = gaps, gaps - digit[own]
    return states, base, len(taken) + width


def _phrases_of(words: LanguageWords, languages: list[str], filters: list[np.ndarray], seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The phrases of some texts that may be frequent and are not among the sorted keys `seen`, for each length.

    `parent` is the key of all words but the last, `word` the last one's. Only single words carry their lang and text.
    """
    lang, before = pa.array(languages, pa.string()), None
    for length, (keys, able) in enumerate(words.phrases(filters)[: len(filters)], 1):
        at = np.flatnonzero(able)
        own, first = np.unique(keys[at], return_index=True)
        known = np.searchsorted(seen, own)
        known[known == len(seen)] = 0
        at = at[first[seen[known] != own]] if len(seen) else at[first]
        columns = {
            "key": keys[at].view(np.int64),
            "words": np.full(len(at), length),
            "parent": before[at].view(np.int64) if length > 1 else np.zeros(len(at), np.int64),
            "word": words.keys[at + length - 1].view(np.int64),
            "lang": lang.take(pa.array(words.row[at])) if length == 1 else pa.nulls(len(at), pa.string()),
            "text": _word_texts(words, at) if length == 1 else pa.nulls(len(at), pa.string()),
        }
        before = keys
        yield pa.RecordBatch.from_pydict(columns)


def count_with_trie(stretch: list[LanguageWords], phrases: pa.Table, longest: int) -> np.ndarray:
    """How often each of `phrases` (key, parent, word) stands in some texts."""
    trie = build_trie(*(phrases[c].to_numpy() for c in ("key", "parent", "word")))
    totals = np.zeros(len(trie.base), np.int64)
    for words in stretch:
        numbers = trie.numbers(words.keys.view(np.int64))
        at, states = np.arange(len(numbers)), np.zeros(len(numbers), np.int64)
        for length in range(longest):
            states = trie.step(states, numbers[at + length])
            at, states = at[states >= 0], states[states >= 0]
            np.add.at(totals, states, 1)
            more = at + length + 1 < len(numbers)
            more[more] = words.joined[at[more] + length]
            at, states = at[more], states[more]
    return totals[trie.states]


def _frequent_phrases(texts: DataFrame, filters: list[np.ndarray], least: int) -> DataFrame:
    """All phrases that stand in `least` places or more: key, words (how many), parent, word, lang, text and places."""
    shared, most = texts.sparkSession.sparkContext.broadcast(filters), TRIE_PHRASES

    def counted(stretch: list[LanguageWords], found: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = pa.Table.from_batches(found).combine_chunks()
        if phrases.num_rows:
            places = pa.array(count_with_trie(stretch, phrases, len(shared.value)))
            yield from phrases.drop(["key"]).append_column("places", places).to_batches(BATCH_ROWS)

    def count(batches):
        stretch, found, seen, size = [], [], np.zeros(0, np.uint64), 0
        for words, languages in _slices(batches):
            fresh = list(_phrases_of(words, languages, shared.value, seen))
            seen = np.sort(np.concatenate([seen, *(f["key"].to_numpy().view(np.uint64) for f in fresh)]), kind="stable")
            stretch, found, size = [*stretch, words], [*found, *fresh], size + len(words.keys)
            if size + len(seen) > most:
                yield from counted(stretch, found)
                stretch, found, seen, size = [], [], np.zeros(0, np.uint64), 0
        if found:
            yield from counted(stretch, found)

    @F.arrow_udf("bigint")
    def key(parent: pa.Array, word: pa.Array) -> pa.Array:
        parents, words = (column.to_numpy().view(np.uint64) for column in (parent, word))
        return pa.array(np.where(parents == 0, words, longer_key(parents, words)).view(np.int64))

    phrase = ["words", "parent", "word", "lang", "text"]
    counts = texts.mapInArrow(count, "words long, parent long, word long, lang string, text string, places long")
    frequent = counts.groupBy(*phrase).agg(F.sum("places").alias("places")).where(F.col("places") >= least)
    return frequent.withColumn("key", key("parent", "word"))


def _word_totals(texts: DataFrame) -> DataFrame:
    def count(batches):
        totals: dict[str, int] = {}
        for words, languages in _slices(batches):
            for name, number in zip(languages, words.counts.tolist(), strict=True):
                totals[name] = totals.get(name, 0) + number
        yield pa.RecordBatch.from_pydict({"lang": pa.array(totals, pa.string()), "words": pa.array(totals.values(), pa.int64())})

    return texts.mapInArrow(count, "lang string, words long").groupBy("lang").agg(F.sum("words").alias("n"))


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of two to `longest` words per language: lang, rank, phrase, a, l, r, n, score.

    Texts (null: empty) are lower-cased (A-Z), cut into pieces at `. , ; : ! ?` and
    line ends, and those into words at spaces and tabs. A language that is null is
    `und`. `a` counts all places of a phrase in the language, which must be `least` or
    more, `n` all its words. A phrase cut in two has the score 1,000,000 a^2 / (l r),
    rounded down, with `l` and `r` the counts of both parts; its worst cut counts, the
    earliest of equal ones. Phrases inside a longer one that has at least `covered`
    hundredths of their places are left out. Equal scores are ordered by `a`, then by
    the phrase's bytes. Repeated rows count as often as they stand there; other columns
    are ignored. Phrases are told apart by 64-bit hashes.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    filters: list[np.ndarray] = []
    for _ in range(longest):
        filters.append(_filter(texts, list(filters), least))
    known = saved(_frequent_phrases(texts, filters, least), "phrase_places")
    single = known.where("words = 1").select(F.col("key").alias("word"), "lang", F.col("text").alias("last"))
    parts = [known.where("words = 1").select("key", "lang", F.col("text").alias("phrase"), F.col("places").alias("a"), "words")]
    for length in range(2, longest + 1):
        before = parts[-1].select(F.col("key").alias("parent"), F.col("phrase").alias("before"))
        longer = known.where(F.col("words") == length).drop("lang").join(before, "parent").join(single, "word")
        parts.append(longer.select("key", "lang", F.concat_ws(" ", "before", "last").alias("phrase"), F.col("places").alias("a"), "words"))
    frequent = parts[0]
    for part in parts[1:]:
        frequent = frequent.unionByName(part)
    frequent = saved(frequent.drop("key"), "frequent_phrases")
    words = F.split("phrase", " ")

    joined = lambda first, number: F.array_join(F.slice(words, first, number), " ")
    several = frequent.where("words > 1")
    start, length = F.col("start"), F.col("length")
    inside = (
        several.where("words > 2")
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
        .groupBy("lang", joined(start, length).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    kept = several.join(inside, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {int(covered)} * a")
    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumns(
        {"first": joined(F.lit(1), F.col("k")), "rest": joined(F.col("k") + 1, F.col("words") - F.col("k"))}
    )
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    exact = "cast({} as decimal(38,0))"
    product, square = f"{exact.format('l')} * {exact.format('r')}", f"{exact.format('a')} * {exact.format('a')} * 1000000"
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumn("score", F.expr(f"({square}) div ({product})"))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    # The best of each share of a language's phrases come first, so that no task ranks all of them.
    best = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    shared = worst.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    leading = shared.withColumn("rank", best("share")).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", best()).where(F.col("rank") <= top)
    return ranked.join(_word_totals(texts), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
