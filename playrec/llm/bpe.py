"""Byte-pair encoding and decoding of whole texts.

A task merges all new words of a batch of texts at once. An index maps every pair of
neighbouring symbols to all places where it stands. The ranks of the pairs in the index are
the active ones; they are applied in ascending order, each at all its places together, and
the pairs that a merge creates are added to the lists of their ranks.

That gives the same as merging word by word: a vocabulary's merge uses only symbols of
earlier merges, so what a merge creates always has a higher rank, and a word's lowest rank
is applied before its others.

Ids agree with the tokenizers library without added special tokens. Defined cases: a null
text is encoded as an empty one, to no ids; no ids decode to an empty text; all columns of
the input are kept, except that one named like the new column is replaced.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from playrec.llm.common import slices
from playrec.llm.word_pieces import LONGEST, REMEMBERED, SPECIAL, PieceCutter, remembering, tokenizer_file


class PairMerger:
    """The merge table of a vocabulary, applied to many pieces at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        # Pairs as one number, sorted, with the rank of each and the symbol it makes.
        self.base = 1 + max(self.ids.values())
        merges = [(self.ids[a] * self.base + self.ids[b], rank, self.ids[a + b])
                  for rank, (a, b) in enumerate(model["merges"])]
        self.pairs, self.rank_of, _ = map(np.array, zip(*sorted(merges)))
        self.made = np.array([m[2] for m in merges])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 for pairs that never merge."""
        pair = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.rank_of[at], -1)

    def merge(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of each piece (not empty, in byte letters)."""
        if not pieces:
            return []
        firsts = [[*map(self.ids.__getitem__, p[:-1]), self.ids[p[-1] + self.end], -1] for p in pieces]
        lengths = np.array([len(f) for f in firsts])
        # One array for all pieces, with -1 between them; next and prev skip merged places.
        symbol = np.array([-1, *(s for f in firsts for s in f)])
        next_ = np.arange(1, len(symbol) + 1)
        prev = np.arange(-1, len(symbol) - 1)
        index: dict[int, list[np.ndarray]] = {}

        def add(places: np.ndarray) -> None:
            ranks = self.ranks(symbol[places], symbol[next_[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, group in zip(ranks[[0, *cuts]].tolist(), np.split(places, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(group)

        active: list[int] = []
        add(np.arange(1, len(symbol) - 1))
        while active:
            rank = heapq.heappop(active)
            places = np.unique(np.concatenate(index.pop(rank)))
            # A place counts only while the pair still stands there.
            places = places[self.ranks(symbol[places], symbol[next_[places]]) == rank]
            if len(places) > 1 and (next_[places[:-1]] == places[1:]).any():
                places = _every_other(places, next_)
            if not len(places):
                continue
            gone = next_[places]
            symbol[places], symbol[gone] = self.made[rank], -2
            next_[places] = next_[gone]
            prev[next_[places]] = places
            add(np.unique(np.concatenate([places, prev[places]])))
        left = symbol != -2
        bounds = np.cumsum(np.concatenate([[1], lengths]))
        kept = np.concatenate([[0], np.cumsum(left)])[bounds]
        ids = symbol[left]
        return [ids[a:b - 1] for a, b in zip(kept[:-1], kept[1:])]


def _every_other(places: np.ndarray, next_: np.ndarray) -> np.ndarray:
    """Of pairs that overlap (as in "aaa") the first, third, ... of each row of them."""
    opens = np.concatenate([[True], next_[places[:-1]] != places[1:]])
    since = np.arange(len(places)) - np.maximum.accumulate(np.where(opens, np.arange(len(places)), 0))
    return places[since % 2 == 0]


def _retyped(docs: DataFrame, old: str, new: StructField) -> StructType:
    return StructType([new if field.name == old else field for field in docs.schema])


def _with_column(batch: pa.RecordBatch, old: str, new: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([values if n == old else batch.column(n) for n in batch.schema.names],
                                      [new if n == old else n for n in batch.schema.names])


def _without_nulls(lists: pa.ListArray) -> pa.ListArray:
    values = lists.flatten()
    if not values.null_count:
        return lists
    valid = np.concatenate([[0], np.cumsum(values.is_valid().to_numpy(False))])
    return pa.ListArray.from_arrays(pa.array(valid[lists.offsets.to_numpy()], pa.int32()), values.drop_null())


def encoder(path: str) -> Callable[[list], list[bytes]]:
    """A function from texts to the ids of each as little-endian 32-bit integers."""
    tokenizer, merger = Tokenizer.from_file(path), PairMerger(path)
    cut = PieceCutter(tokenizer)
    # Special tokens stand for themselves wherever a text has them.
    special = {t.content: np.array([i], "<u4").tobytes()
               for i, t in tokenizer.get_added_tokens_decoder().items()}
    at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
    known = dict(special)

    def pieces(word: str) -> list[str]:
        if SPECIAL not in word:
            return cut(word)
        return [piece for part in at_special.split(word)
                for piece in ([part] if part in special else cut(part))]

    def encode(words: list[bytes]) -> list[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
            known.update(special)
        cuts = [pieces(word.decode()) for word in words]
        new = list(dict.fromkeys(p for c in cuts for p in c if p not in known))
        known.update(zip(new, (ids.astype("<u4").tobytes() for ids in merger.merge(new))))
        coded = [b"".join(map(known.__getitem__, c)) for c in cuts]
        for piece in new:
            if len(piece) > LONGEST:
                del known[piece]
        return coded

    return remembering(encode)


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the column ``ids`` (array of integers) in place of ``text``."""
    docs, path = docs.drop("ids"), tokenizer_file(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(path)
        for batch in slices(batches, max_bytes=8 << 20):
            coded = of(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, coded)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(coded), np.int32)))
            yield _with_column(batch, "text", "ids", ids)

    return docs.mapInArrow(encode, _retyped(docs, "text", StructField("ids", ArrayType(IntegerType()))))


def decode_texts(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded`` after its ``ids``: their tokens with a space
    between, special tokens included, as the vocabulary names no decoder. Ids that it
    doesn't have are passed over."""
    encoded, path = encoded.drop("decoded"), tokenizer_file(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(path)
        tokens = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = batch.column("ids")
                flat = ids.flatten()
                flat = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens))), flat, None)
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
                named = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(flat))
                texts = pc.binary_join(_without_nulls(named), " ")
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))
