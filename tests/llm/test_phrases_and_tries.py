"""Phrase counts, sentence pieces and conversation tries against plain versions of their rules.
All texts and chat turns are made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from playrec.llm import collocations, conversation_trie, sentence_pieces

ODD_TEXTS = [None, "", " ", "   a", "a  ", "▁", "▁▁a b▁c", " ▁", "\n\n a\t b", "你好 世界 😀😀", "a b",
             "<s> </s> <unk> <0x41>", "\x00 x", "x" * 50_000, "é è\r\n", "hello   world    ", "a▁"]


# -- sentence pieces

def test_pieces_and_texts_are_those_of_the_library(spark):
    library = SentencePieceProcessor(model_file=sentence_pieces.model_file())
    rows = [(i, t, "x", "y") for i, t in enumerate(ODD_TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, decoded string")
    coded = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs))
    assert coded.columns == ["doc_id", "ids", "decoded"]
    for row in coded.collect():
        ids = library.encode(rows[row.doc_id][1] or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids))
    assert sentence_pieces.encode_pieces(docs.limit(0)).count() == 0


def test_any_ids_decode_as_in_the_library():
    library, random = SentencePieceProcessor(model_file=sentence_pieces.model_file()), np.random.default_rng(3)
    lists = [random.integers(0, random.choice([300, 32_000]), random.integers(0, 6)).tolist() for _ in range(3000)]
    decode = sentence_pieces.ChunkDecoder(sentence_pieces.model_file())
    assert decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [library.decode(ids) for ids in lists]


# -- collocations

def plain_collocations(rows, min_count, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        within = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= often[q]}
        scored = []
        for p, a in often.items():
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            if p not in within:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.fixture
def phrase_rows():
    random = np.random.default_rng(5)
    words = ["The", "cat", "sat", "on", "mat,", "é", "X\tY", "a.b", "\x0b", "you?", "ü" * 300]
    rows = [(random.choice(["en", "de", None, "und"]), " ".join(random.choice(words, random.integers(0, 80))))
            for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("fr", "no phrase comes twice"), ("en", "the the " * 5000)]


@pytest.mark.parametrize("small", [False, True], ids=["one run", "many runs"])
def test_collocations_match_plain_counting(spark, phrase_rows, small, monkeypatch):
    rows = [(str(lang) if lang else None, text) for lang, text in phrase_rows]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string")
    if small:  # bursts, spilled subtrees and new ids, in this process
        for name, value in (("MAX_LEAF", 20), ("MAX_HELD", 100), ("MAX_ASIDE", 1), ("MAX_WORDS", 64)):
            monkeypatch.setattr(collocations, name, value)
        batch = pa.RecordBatch.from_pydict({"lang": [r[0] or "und" for r in rows], "text": [r[1] or "" for r in rows]})
        runs = pa.Table.from_batches(list(collocations._count_phrases(5)(iter([batch])))).sort_by(
            [("part", "ascending"), ("lang", "ascending")])
        assert len(runs) > 100
        merged = pa.Table.from_batches(list(collocations._merge_partition(3)(iter(runs.to_batches()))))
        monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(
            [tuple(r.values()) for r in merged.to_pylist()], collocations._COUNTS))
    found = collocations.collocations(docs, min_count=3, top=15)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 3, 15)


def test_runs_stay_long_with_many_partitions():
    """Phrases that leave the tries are gathered before they are dealt to partitions."""
    random = np.random.default_rng(8)
    words = [f"w{i}" for i in range(30_000)]
    texts = [" ".join(random.choice(words, 50_000)) for _ in range(16)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    n_parts, held = 50, collocations.MAX_HELD
    runs = pa.Table.from_batches(list(collocations._count_phrases(n_parts)(iter([batch]))))
    phrases = sum(runs["n"].to_pylist())
    assert phrases > 2 * held
    assert len(runs) <= n_parts * (1 + phrases // held)


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


# -- conversation tries

def plain_trie(turns, ids):
    said = {c: [] for c in ids}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            said.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(v)] for c, v in said.items()}
    nodes = defaultdict(list)
    for c, path in said.items():
        for d in range(len(path) + 1):
            nodes[tuple(path[:d])].append(c)
    children, leaves, saved = Counter(n[:-1] for n in nodes if n), Counter(), Counter()
    for node, members in nodes.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members) - 1) * len(node[-1][1]) if node else 0
    ends = lambda n, m: hashlib.sha256(",".join(str(c) for c in sorted(m) if len(said[c]) == len(n)).encode()).hexdigest()
    return sorted((min(m), len(n), min(nodes[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n], ends(n, m))
                  for n, m in nodes.items())


def test_trie_matches_a_plain_one(spark):
    random = np.random.default_rng(7)
    turns = [(int(c), t, str(random.choice(["user", "bot"])), str(random.choice(["hi", "é😀", "no"])))
             for c in random.permutation(400) for t in range(random.integers(0, 6))]
    # A common opening, a long conversation, repeated and null turns, nulls in every column.
    turns += [(c, t, "user", "same") for c in range(1000, 1200) for t in range(3)]
    turns += [(5000, t, "user", "on and on") for t in range(150)] + [(7, 1, "bot", "x")] * 3
    turns += [(8, None, None, None), (8, None, None, ""), (None, 1, "user", "nobody"), (9, 2, None, "last")]
    frame = spark.createDataFrame([(*t, 0, 0) for t in turns],
                                  "conv_id bigint, turn bigint, role string, text string, depth int, high int")
    silent = spark.createDataFrame([(c,) for c in (-5, 3, 20_000)], "conv_id bigint")
    for shard_rows in (100, 10**6):
        found = conversation_trie.prefix_trie(frame, silent, shard_rows)
        assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in found.collect()) == plain_trie(turns, [-5, 3, 20_000])


def test_no_turns_make_no_trie(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_trie.prefix_trie(turns).count() == 0


def test_slots_are_dense_and_verified():
    digests = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    table = conversation_trie.SlotTable(*np.tile(digests, 2))
    assert sorted(table.slots(*digests)) == list(range(5000))
    assert (table.slots(digests[0], digests[1] + np.uint64(1)) == -1).all()
