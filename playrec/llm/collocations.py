"""Mine phrases of two and three words that occur together more often than their parts suggest.

Each task counts all words, pairs and triples of its texts in a HAT-trie: a shallow trie over
word ids whose leaves are hash tables. A table that grows too large bursts into one table for
each branch of its phrases' next word. When all tables together grow too large, the largest
subtrees are set aside. What was set aside is written out as sorted runs once it is much, so
that runs stay long however many partitions there are. Runs are dealt by the beginning of their
phrases to partitions, and each partition merges its runs into whole counts. Phrases below the least
count end there; only the others become rows that are joined and ranked.

A text is lower-cased (A-Z) and cut at punctuation and line ends into pieces, and these at
spaces and tabs into words; phrases don't cross pieces. Everything is counted per language.

Defined cases: a null text is empty; a null language is ``und``, together with rows that say
so; repeated rows count again; a table without a frequent phrase gives no rows. Only ``text``
and ``lang`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrec.llm.common import slices, text_bytes, written

UNKNOWN = "und"
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
# A phrase is one number: three word ids of 21 bits, 0 for none.
WORD_BITS = 21
FAN = 16
# Bytes of text that are counted at a time.
SLICE = 1 << 20
# Phrases in a leaf before it bursts, in all of a task's tries before subtrees are set aside, and
# aside before they are written.
MAX_LEAF = 1 << 17
MAX_HELD = 1 << 19
MAX_ASIDE = 1 << 20
# Words that a language's ids are given to before they start anew, and bytes of these words.
MAX_WORDS = 1 << 20
MAX_WORD_BYTES = 64 << 20
# Bytes of text for each partition that merges runs.
MERGE_BYTES = 12 << 20

_RUN = "part int, lang string, n int, words binary, phrases binary"
_COUNTS = "lang string, phrase string, n_words int, f bigint"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _listed(words: pa.Array) -> list[bytes]:
    # Many times faster than to_pylist, which makes an Arrow scalar of each word.
    return words.to_numpy(zero_copy_only=False).tolist()


def word_at(phrases: np.ndarray, place: int) -> np.ndarray:
    """The id of the first, second or third word (``place`` 0 to 2) of each phrase."""
    return (phrases >> np.uint64(WORD_BITS * (2 - place))) & np.uint64((1 << WORD_BITS) - 1)


class Leaf:
    """A hash table from phrases to counts; a phrase sits at the first free place from its own on."""

    def __init__(self, size: int = 1 << 10):
        self.phrases, self.counts, self.n = np.zeros(size, np.uint64), np.zeros(size, np.int64), 0

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        used = np.flatnonzero(self.phrases)
        return self.phrases[used], self.counts[used]

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add to the counts of ``phrases``, which are distinct."""
        size = len(self.phrases)
        if 2 * (self.n + len(phrases)) > size:
            held = self.items()
            self.__init__(1 << int(2 * (self.n + len(phrases))).bit_length())
            self.add(*held)
            size = len(self.phrases)
        place = (_mix(phrases) & np.uint64(size - 1)).astype(np.int64)
        while len(phrases):
            free = self.phrases[place] == 0
            self.phrases[place[free]] = phrases[free]
            mine = self.phrases[place] == phrases
            self.counts[place[mine]] += counts[mine]
            self.n += int((free & mine).sum())
            phrases, counts, place = phrases[~mine], counts[~mine], (place[~mine] + 1) % size


class Trie:
    """A leaf, or a branch for each group of ids that the next word may have."""

    def __init__(self, level: int = 0):
        self.level, self.leaf, self.branches = level, Leaf(), None

    @property
    def n(self) -> int:
        return self.leaf.n if self.branches is None else sum(b.n for b in self.branches)

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        if self.branches is None:
            self.leaf.add(phrases, counts)
            if self.leaf.n <= MAX_LEAF or self.level == 3:
                return
            (phrases, counts), self.leaf = self.leaf.items(), None
            self.branches = [Trie(self.level + 1) for _ in range(FAN)]
        group = (word_at(phrases, self.level) % np.uint64(FAN)).astype(np.int8)
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(FAN + 1))
        for branch, a, b in zip(self.branches, cuts[:-1], cuts[1:]):
            if b > a:
                branch.add(phrases[order[a:b]], counts[order[a:b]])

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        if self.branches is None:
            return self.leaf.items()
        return tuple(map(np.concatenate, zip(*(b.items() for b in self.branches))))

    def take_largest(self) -> tuple[np.ndarray, np.ndarray]:
        """Remove the subtree below the largest branch, or all there is, and return its phrases."""
        if self.branches is None:
            items, self.leaf = self.leaf.items(), Leaf()
            return items
        largest = max(range(FAN), key=lambda i: self.branches[i].n)
        items, self.branches[largest] = self.branches[largest].items(), Trie(self.level + 1)
        return items


class LanguageCounts:
    """The words and the trie of one language in one task."""

    def __init__(self, lang: str, n_parts: int):
        self.lang, self.n_parts = lang, n_parts
        self.start()

    def start(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.id_bytes = 0
        # The words by their ids, and their hashes; id 0 is no word.
        self.words, self.hashes = [pa.array([b""], pa.large_binary())], [np.zeros(1, np.uint64)]
        self.trie = Trie()
        self.aside, self.n_aside = [], 0

    def add(self, texts: pa.Array) -> Iterator[tuple]:
        """Count the phrases of ``texts``; yields runs where the ids have to start anew."""
        data, offsets = text_bytes(texts)
        letter = ~GAPS[data]
        opens = letter.copy()
        opens[1:] &= ~letter[:-1]
        heads = offsets[:-1][np.diff(offsets) > 0]
        opens[heads] = letter[heads]
        starts = np.flatnonzero(opens)
        if not len(starts):
            return
        piece = (np.searchsorted(np.flatnonzero(BREAKS[data]), starts) + np.searchsorted(heads, starts, "right"))
        ends = np.append((np.cumsum(letter, dtype=np.int32) - 1)[starts], letter.sum()).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(ends), pa.py_buffer(LOWER[data[letter]])])
        for at in range(0, len(words), MAX_WORDS):
            # Phrases that begin in this stretch may end in the next two words.
            coded, pieces = words.slice(at, MAX_WORDS + 2).dictionary_encode(), piece[at:at + MAX_WORDS + 2]
            if len(self.ids) > MAX_WORDS // 2 or self.id_bytes > MAX_WORD_BYTES:
                yield from self.finish()
            known, n_known = self.ids, len(self.ids)
            ids = np.array([known.setdefault(w, len(known) + 1) for w in _listed(coded.dictionary)], np.uint64)
            if len(known) > n_known:
                new = coded.dictionary.filter(pa.array(ids > n_known))
                self.words.append(new)
                self.hashes.append(np.array([xxhash.xxh3_64_intdigest(w) for w in _listed(new)], np.uint64))
                self.id_bytes += 2 * new.nbytes  # the dict holds them as well
            one = ids[coded.indices.to_numpy()] << np.uint64(2 * WORD_BITS)
            two = one[:-1] | one[1:] >> np.uint64(WORD_BITS)
            three = two[:-1] | one[2:] >> np.uint64(2 * WORD_BITS)
            found = [one[:MAX_WORDS], two[:MAX_WORDS][(pieces[:-1] == pieces[1:])[:MAX_WORDS]],
                     three[pieces[:-2] == pieces[2:]]]
            self.trie.add(*np.unique(np.concatenate(found), return_counts=True))

    def set_aside(self) -> None:
        """Take the largest subtree out of the trie."""
        self.aside.append(self.trie.take_largest())
        self.n_aside += len(self.aside[-1][0])

    def finish(self) -> Iterator[tuple]:
        """Write all phrases and start anew, ids included."""
        self.aside.append(self.trie.items())
        self.trie = Trie()
        yield from self.write()
        self.start()

    def write(self) -> Iterator[tuple[int, str, int, bytes, bytes]]:
        """Write what was set aside, as one run for each partition of phrase beginnings: the
        words and, sorted, the phrases by the places of their words, with counts."""
        phrases, counts = map(np.concatenate, zip(*self.aside))
        self.aside, self.n_aside = [], 0
        if not len(phrases):
            return
        order = np.argsort(phrases)
        phrases, counts = phrases[order], counts[order]
        opens = np.flatnonzero(np.diff(phrases, prepend=np.uint64(0)))
        phrases, counts = phrases[opens], np.add.reduceat(counts, opens)
        places = np.stack([word_at(phrases, i).astype(np.int32) for i in range(3)])
        del phrases, order, opens
        self.words, self.hashes = [pa.concat_arrays(self.words)], [np.concatenate(self.hashes)]
        words, hashes = self.words[0], self.hashes[0]
        # The third word counts with a few bits, so that a very common pair is spread as well.
        part = hashes[places[2]] & np.uint64(63)
        for place in places[1::-1]:
            part = _mix(part + hashes[place])
        part = (part % np.uint64(self.n_parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=self.n_parts))
        codec = pa.Codec("zstd", 1)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            chosen = order[a:b]
            own, place = np.unique(places[:, chosen], return_inverse=True)
            listed = b" ".join(_listed(words.take(pa.array(own))))
            numbers = np.concatenate([place.reshape(3, -1), [counts[chosen]]]).astype("<u4")
            if own[0]:
                numbers[:3] += 1  # place 0 stands for no word in every run
                listed = b" " + listed
            planes = numbers.view(np.uint8).reshape(4, -1, 4).transpose(0, 2, 1).tobytes()
            yield (int(part[chosen[0]]), self.lang, b - a, len(listed).to_bytes(8, "little")
                   + codec.compress(listed, asbytes=True), codec.compress(planes, asbytes=True))


def _count_phrases(n_parts: int):
    names = [column.split()[0] for column in _RUN.split(", ")]
    types = [pa.int32(), pa.string(), pa.int32(), pa.binary(), pa.binary()]

    def rows(runs: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for run in runs:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(run, types)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, LanguageCounts] = {}
        for batch in slices(batches, max_bytes=SLICE):
            langs = batch.column("lang").dictionary_encode()
            numbers = langs.indices.to_numpy()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                counts = held.setdefault(lang, LanguageCounts(lang, n_parts))
                yield from rows(counts.add(batch.column("text").filter(pa.array(numbers == i))))
            while sum(c.trie.n for c in held.values()) > MAX_HELD:
                max(held.values(), key=lambda c: c.trie.n).set_aside()
                if sum(c.n_aside for c in held.values()) > MAX_ASIDE:
                    yield from rows(max(held.values(), key=lambda c: c.n_aside).write())
        for counts in held.values():
            yield from rows(counts.finish())

    return count


def _split(listed: bytes) -> pa.Array:
    """Words that single spaces part."""
    data = np.frombuffer(listed, np.uint8)
    gap = data == 32
    ends = np.flatnonzero(gap)
    offsets = np.concatenate([[0], ends - np.arange(len(ends)), [len(data) - len(ends)]])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) + 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(data[~gap])])


def merge_runs(runs: list[tuple[int, bytes, bytes]]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all runs, the distinct phrases as three rows of places in them, and the sum
    of each phrase's counts."""
    codec, listed, numbers, before = pa.Codec("zstd", 1), [], [], 0
    for n, words, phrases in runs:
        words = _split(codec.decompress(words[8:], int.from_bytes(words[:8], "little"), asbytes=True))
        planes = np.frombuffer(codec.decompress(phrases, 16 * n, asbytes=True), np.uint8)
        part = planes.reshape(4, 4, n).transpose(0, 2, 1).copy().view("<u4").reshape(4, n).astype(np.int64)
        part[:3] += before
        before += len(words)
        listed.append(words)
        numbers.append(part)
    coded = pa.concat_arrays(listed).dictionary_encode()
    numbers = np.concatenate(numbers, axis=1)
    first, second, third = coded.indices.to_numpy().astype(np.int64)[numbers[:3]]
    pairs, pair = np.unique(first << 32 | second, return_inverse=True)
    order = np.argsort(whole := pair << 32 | third, kind="stable")
    whole, opens = whole[order], np.flatnonzero(np.diff(whole[order], prepend=-1))
    pair, third = whole[opens] >> 32, whole[opens] & 0xFFFFFFFF
    places = np.stack([pairs[pair] >> 32, pairs[pair] & 0xFFFFFFFF, third])
    return coded.dictionary, places, np.add.reduceat(numbers[3][order], opens)


def _merge_partition(min_count: int):
    def frequent(lang: str, runs: list) -> pa.RecordBatch:
        words, places, counts = merge_runs(runs)
        none = words.index(b"").as_py()  # the place of no word
        single = places[1] == none
        often = np.flatnonzero(counts >= min_count)
        listed = _listed(words)
        phrases = [b" ".join([listed[i] for i in p if i != none]) for p in places[:, often].T.tolist()]
        # The count of all words goes along as that of the phrase of no words.
        return pa.RecordBatch.from_pydict({
            "lang": [lang] * (len(often) + 1), "phrase": pa.array([b"", *phrases], pa.binary()).cast(pa.string()),
            "n_words": pa.array([0, *(places[:, often] != none).sum(axis=0)], pa.int32()),
            "f": pa.array([counts[single].sum(), *counts[often]], pa.int64())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, runs = None, []
        for batch in batches:
            for part, lang, *run in zip(*(column.to_pylist() for column in batch.columns)):
                if runs and (part, lang) != key:
                    yield frequent(key[1], runs)
                    runs = []
                key = (part, lang)
                runs.append(run)
        if runs:
            yield frequent(key[1], runs)

    return merge


def phrase_counts(docs: DataFrame, min_count: int = 10) -> DataFrame:
    """Words, pairs and triples that occur ``min_count`` times or more: ``lang``, ``phrase``,
    ``n_words`` and ``f``. Rows of no words hold parts of the number of all words."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    n_parts = max(docs.sparkSession.sparkContext.defaultParallelism, 1 + size // MERGE_BYTES)
    runs = texts.mapInArrow(_count_phrases(n_parts), _RUN)
    return (runs.repartition(n_parts, "part").sortWithinPartitions("part", "lang")
            .mapInArrow(_merge_partition(min_count), _COUNTS))


def _phrase(first: int, last: int) -> Column:
    """The words from ``first`` to ``last`` of the column ``words``."""
    return F.array_join(F.slice("words", first, last - first + 1), " ")


def collocations(docs: DataFrame, min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``, ``phrase``, its count
    ``a``, the counts ``l`` and ``r`` of its parts, ``n`` words in all, and ``score``.

    The score is a x a / (l x r) in millionths at the cut into two parts where it is lowest, the
    first such. Pairs that stand within one triple in ``covered`` percent of their occurrences
    or more are left out. Counts are multiplied as decimals of 38 digits, which is exact up to
    counts of 10 to the 16."""
    counts = written(phrase_counts(docs, min_count), "phrases")
    totals = counts.where("n_words = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = counts.where("n_words >= 2").select(
        "lang", "phrase", "n_words", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda name, first, last: F.struct(F.lit(name).alias("name"), _phrase(first, last).alias("part"))
    pair = F.array(part("l1", 1, 1), part("r1", 2, 2))
    triple = F.array(part("l1", 1, 1), part("r1", 2, 3), part("l2", 1, 2), part("r2", 3, 3))
    parts = phrases.select("lang", "phrase", "n_words", "a",
                           F.inline(F.when(F.col("n_words") == 2, pair).otherwise(triple)))
    known = counts.where("n_words in (1, 2)").select("lang", F.col("phrase").alias("part"), "f")
    cuts = (parts.join(known, ["lang", "part"]).groupBy("lang", "phrase", "n_words", "a")
            .agg(*(F.max(F.when(F.col("name") == name, F.col("f"))).alias(name) for name in ("l1", "r1", "l2", "r2"))))

    exact = lambda column: F.col(column).cast("decimal(19,0)")
    cut = lambda k: F.when(F.col(f"l{k}").isNotNull(), F.struct(
        F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000), exact(f"l{k}") * exact(f"r{k}")).alias("score"),
        F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    scored = cuts.select("lang", "phrase", "n_words", "a", F.least(cut(1), cut(2)).alias("cut"))
    longest = (phrases.where("n_words = 3")
               .select("lang", "a", F.explode(F.array(_phrase(1, 2), _phrase(2, 3))).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    kept = (scored.join(longest, ["lang", "phrase"], "left")
            .where((F.col("n_words") == 3) | F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
