"""Text operators on small made-up documents, against plain versions of the same rules."""

import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playrec.llm import (bpe, chunk_dedup, elias_fano, line_dedup, quality, simhash, token_files,
                         word_pieces)

SCHEMA = "doc_id bigint, text string, source string, line string, doc string, ids string"
# Made up for the tests: odd characters, special strings, nothing at all.
ODD_TEXTS = [None, "", " \n ", "aaaa aaaaa", "Hello's WORLD'LL 123 ½²", "İstanbul ΣΑΣ naïve é",
             "<|endoftext|>a<|startoftext|> <|x|>", "你好 \x1c a\x85b 😀😀 don't''s", "a" * 5000, "\x00 \x7f"]


def docs(spark, rows):
    """Rows of (doc_id, text[, source]) with columns that the operators use inside."""
    return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else None, "x", "y", "z") for r in rows], SCHEMA)


def vocabulary():
    return word_pieces.tokenizer_file()


def prose(seed, n_words):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefghij"), random.integers(2, 9))) for _ in range(n_words))


@pytest.mark.parametrize("values", [[], [0], [5, 5, 9], [0, 3, 1000, 100_000], [2**40, 2**40 + 1], list(range(0, 9000, 3))])
def test_elias_fano_gives_back_every_value(values):
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert coded.all().tolist() == values
    assert [coded[i] for i in range(len(values))] == values


def test_encoders_agree_with_the_library():
    library = Tokenizer.from_file(vocabulary())
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    for encode in (bpe.encoder(vocabulary()), token_files.library_encoder(vocabulary())[0]):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(ODD_TEXTS)] == expected


@pytest.mark.parametrize("encoder", [bpe.encoder, lambda path: token_files.library_encoder(path)[0]])
def test_encoders_do_not_remember_texts_without_spaces(encoder):
    encode, library = encoder(vocabulary()), Tokenizer.from_file(vocabulary())
    texts = [prose(seed, 4000).replace(" ", "") for seed in range(20)]
    encode(texts[:1])
    tracemalloc.start()
    for text in texts:
        coded = encode([text])
    del coded
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 200_000
    assert np.frombuffer(encode(texts[:1])[0], "<u4").tolist() == library.encode(texts[0], add_special_tokens=False).ids


def test_words_are_looked_up_once_and_forgotten_when_too_many(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 3)
    asked = []
    known = token_files.Remembered(lambda key: asked.append(key) or key.upper())
    assert [known[key] for key in "abacbdaa"] == list("ABACBDAA")
    assert asked == list("abcda") and len(known) <= 3
    endings = ["end.", "End,", "end7", "end'", "it's", "x<|", "end\x7f", "end\x01", "é.", "a..", "<|endoftext|>."]
    library = Tokenizer.from_file(vocabulary())
    encode = token_files.library_encoder.__wrapped__(vocabulary())[0]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(endings)] == [
        library.encode(text, add_special_tokens=False).ids for text in endings]


def test_encode_and_decode_keep_other_columns(spark):
    library = Tokenizer.from_file(vocabulary())
    coded = bpe.decode_texts(bpe.encode_texts(docs(spark, list(enumerate(ODD_TEXTS)))))
    assert coded.columns == ["doc_id", "ids", "source", "line", "doc", "decoded"]
    for row in coded.collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_token_files_round_trip_in_doc_id_order(spark):
    library = Tokenizer.from_file(vocabulary())
    rows = [(7 * i - 20, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id")]
    read = token_files.read_token_files(token_files.write_token_files(docs(spark, rows[::-1]))).collect()
    start = 0
    for (doc_id, text), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)),
                                   sorted(read, key=lambda r: r.start), strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_one_document_is_read_alone(spark):
    path = token_files.write_token_files(docs(spark, [(1, "one two"), (2, "three")]).coalesce(1)).first().path
    file = token_files.TokenFile(path)
    assert file.document(len(file.doc_ids) - 1)[-1] == 2


def plain_line_dedup(rows):
    """The rule read off: windows in document order, each later one covers its lines."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for k in range(len(full) - 2):
            window = tuple(lines[i].strip() for i in full[k:k + 3])
            if seen.setdefault(window, (doc_id, k)) != (doc_id, k):
                gone.update(range(k, k + 3))
        number, kept = -1, []
        for line in lines:
            number += bool(line.strip())
            if number not in gone:
                kept.append(line)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def test_line_dedup_matches_the_plain_rule(spark):
    random = np.random.default_rng(3)
    rows = [(i, "\n".join(random.choice(["a", "b", " c", "d", "", "e"], random.integers(0, 12)))) for i in range(80)]
    rows += [(90, None), (91, "a\nb"), (92, "z\nz\nz\nz\nz"), (93, rows[5][1])]
    result = line_dedup.remove_repeated_lines(docs(spark, rows))
    assert result.columns == docs(spark, []).columns
    assert {r.doc_id: r.text for r in result.collect()} == plain_line_dedup(rows)


def test_line_dedup_of_rows_without_or_with_equal_ids(spark):
    text = "one\ntwo\nthree"
    result = line_dedup.remove_repeated_lines(docs(spark, [(1, text), (1, text), (None, text)]))
    assert sorted((r.doc_id or 0, r.text) for r in result.collect()) == [(0, ""), (1, text), (1, text)]
    assert line_dedup.remove_repeated_lines(docs(spark, [(1, text), (2, text)]), keep_emptied=False).count() == 1


def test_gear_hash_equals_rolling():
    data = np.random.default_rng(0).integers(0, 256, 300, dtype=np.uint8)
    rolled, state = [], 0
    for byte in data.tolist():
        state = (state * 2 + int(chunk_dedup.GEAR[byte])) % 2**32
        rolled.append(state)
    assert chunk_dedup.gear_hashes(data).tolist() == rolled


def test_repeated_passages_are_found_wherever_they_stand(spark):
    passage = prose(1, 60)
    rows = [(i, prose(100 + i, 80)) for i in range(20)]
    rows += [(50, prose(2, 31) + " " + passage + " " + prose(3, 40)), (51, passage), (52, "x " + passage + prose(4, 9)),
             (60, None), (61, ""), (62, "ab" * 5000), (None, passage)]
    found = chunk_dedup.repeated_passages(docs(spark, rows)).where("doc_id is null or doc_id <> 62").collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(51, 50), (52, 50), (None, 50)}
    texts = dict(rows)
    for r in found:
        assert texts[r.doc_id].encode()[r.start:r.stop].decode() in passage


@pytest.mark.parametrize("phrase", ["and", "the", "der", "a b c", "one two three four five six seven"])
def test_repetitive_passages_are_found_in_other_surroundings(spark, phrase):
    run = " ".join([phrase] * 60)
    rows = [(i, f"{prose(10 + i, 40 + i)} {run} {prose(20 + i, 30)}") for i in (1, 2)]
    # What a document repeats of itself is reported too, so the copy must come from the first one.
    first = [r for r in chunk_dedup.repeated_passages(docs(spark, rows)).collect() if r.doc_id == 2]
    assert [r.first_doc_id for r in first] == [1]
    text = rows[1][1].encode()[first[0].start:first[0].stop].decode()
    assert text in run and len(text) >= len(run) - 100


def test_long_repetitions_take_few_rows(spark):
    rows = docs(spark, [(1, "and " * 5000), (2, "x " + "and " * 5000)])
    assert chunk_dedup.text_pieces(rows).count() < 20
    found = {r.doc_id: r for r in chunk_dedup.repeated_passages(rows).collect()}
    assert set(found) == {1, 2} and all(r.stop - r.start > 19_900 and r.n_chunks > 1000 for r in found.values())


def test_rows_that_share_an_id_each_have_their_passages(spark):
    passage = prose(1, 60)
    once = [(1, passage), (2, "x " + passage), (None, "y " + passage)]
    more = [(2, "x " + passage), (2, prose(5, 9) + passage), (None, "y " + passage), (None, prose(6, 7) + passage)]
    single, repeated = (chunk_dedup.repeated_passages(docs(spark, rows)).collect() for rows in (once, once + more))
    assert {r.doc_id for r in single} == {2, None} and len(single) == 2
    assert len(repeated) == 4 and set(single) < set(repeated)
    assert {r.first_doc_id for r in repeated} == {1}


def test_passages_stand_earlier_as_a_whole(spark):
    # Three passages of different documents, put together in one: each is found, not their sum.
    parts = [prose(i, 60) for i in (1, 2, 3)]
    rows = [(i, f"{prose(10 + i, 20)} {part} {prose(20 + i, 20)}") for i, part in enumerate(parts)]
    rows += [(9, " ".join(parts)), (10, " ".join(parts[::-1]))]
    texts = {i: text.encode() for i, text in rows}
    found = chunk_dedup.repeated_passages(docs(spark, rows)).collect()
    assert sorted(r.doc_id for r in found) == [9] * 3 + [10] * 3
    for r in found:
        passage = texts[r.doc_id][r.start:r.stop]
        assert any(passage in text for i, text in texts.items() if i < r.doc_id)


def test_repeated_passages_are_removed(spark):
    passage = prose(1, 60)
    rows = [(1, f"{prose(2, 20)} {passage} {prose(3, 20)}"), (2, passage), (3, f"{prose(4, 20)} {passage} {prose(5, 20)}"),
            (3, f"{prose(4, 20)} {passage} {prose(5, 20)}"), (4, None), (5, ""), (None, prose(6, 30))]
    given = docs(spark, rows).withColumn("spans", F.lit("own column"))
    left = chunk_dedup.remove_repeated_passages(given)
    assert left.columns == given.columns
    texts = {}
    for r in left.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert [texts[i] for i in (1, 4, 5, None)] == [[rows[0][1]], [None], [""], [rows[-1][1]]]
    assert len(texts[2][0]) < 80 and len(texts[3]) == 2 and texts[3][0] == texts[3][1]
    assert texts[3][0].startswith(prose(4, 20)) and texts[3][0].endswith(prose(5, 20))
    assert len(texts[3][0]) < len(rows[2][1]) - len(passage) + 80


def test_cut_passages_keeps_characters_whole():
    assert chunk_dedup.cut_passages("aéb", [(0, 2)]) == "éb"
    assert chunk_dedup.cut_passages("abcdef", [(1, 2), (3, 5)]) == "acf"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(i, 400) for i in range(6)]
    rows = [(i, t) for i, t in enumerate(base)] + [(10 + i, t + " end") for i, t in enumerate(base)]
    rows += [(20, None), (21, " "), (22, "one"), (23, "ONE"), (24, base[0]), (24, base[0]), (None, base[1])]
    prints = [plain_fingerprint(t) for _, t in rows]
    component = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    expected = sorted((str(d), prints[i], min(r[0] for r, c in zip(rows, component) if c == component[i] and r[0] is not None))
                      for i, (d, _) in enumerate(rows))
    result = simhash.near_duplicates(docs(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.bits % 2**64, r.component_id) for r in result) == expected
    kept = [r.doc_id for r in simhash.keep_one_of_each(docs(spark, rows)).collect()]
    assert sorted(d for d in kept if d is not None) == sorted({e[2] for e in expected})


def test_one_row_of_each_group_stays(spark):
    a, b = prose(1, 300), prose(2, 300)
    rows = [(1, a), (1, b), (1, a), (2, b), (3, a + " end"), (None, b), (None, prose(3, 50)), (None, None)]
    kept = simhash.keep_one_of_each(docs(spark, rows))
    assert kept.columns == docs(spark, []).columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == sorted(
        [("1", a), ("1", b), ("None", prose(3, 50)), ("None", "")])


@pytest.mark.parametrize("max_group", [20_000, 40])
def test_fingerprint_links_connect_chains(spark, monkeypatch, max_group):
    monkeypatch.setattr(simhash, "MAX_GROUP", max_group)
    chain = [0]
    for i in range(60):  # each differs from the last in two bits
        chain.append(chain[-1] ^ (3 << (i * 2 % 62)) ^ (1 << 63 if i % 31 == 30 else 0))
    bits = np.array(sorted(set(chain)), np.uint64)
    apart = np.bitwise_count(bits[:, None] ^ bits[None]) <= 2
    roots = simhash.local_roots(len(bits), iter([np.nonzero(apart)]))
    frame = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits bigint")
    found = simhash.connected_components(simhash.fingerprint_links(frame, 2)).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.root, set()).add(row.node)
    expected = [{int(b) for b in bits[roots == r].view(np.int64)} for r in set(roots.tolist())]
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected if len(g) > 1)


def test_quality_classifier_on_held_out_documents(spark):
    # Made up: good prose against shouted and repeated words.
    texts = [prose(i, 60) if i % 2 else (prose(i, 6) + "!! ").upper() * 8 for i in range(200)]
    rows = docs(spark, [*enumerate(texts), (900, None), (901, ""), (None, "a b")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(None, 1), (5000, 0), (3, None)],
                                   "doc_id bigint, label int")
    model = quality.fit(rows, labels)
    scores = model.scores(texts[150:] + [None, "", " "])
    assert np.mean((scores[:50] >= quality.GOOD) == (np.arange(150, 200) % 2 == 1)) >= 0.95
    assert len(set(scores[50:])) == 1 and np.isfinite(scores).all()
    untaught = quality.fit(rows, labels.limit(0))
    assert untaught.scores(["a b c", None]).tolist() == [0.5, 0.5]


def test_empty_tables(spark):
    empty = docs(spark, [])
    for result in (bpe.decode_texts(bpe.encode_texts(empty)), line_dedup.remove_repeated_lines(empty),
                   chunk_dedup.repeated_passages(empty), simhash.near_duplicates(empty),
                   token_files.read_token_files(token_files.write_token_files(empty))):
        assert result.count() == 0
