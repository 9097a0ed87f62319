"""The whole pipeline on a small corpus made up for the test."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from playrec.llm.word_pieces import tokenizer_file


def prose(seed, n_words):
    random = np.random.default_rng(seed)
    words = ["".join(random.choice(list("abcdefghij"), random.integers(2, 9))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n_words, 10))


def write(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, ids string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, tmp_path):
    notice = prose(999, 40)
    good = {i: prose(i, 120) for i in range(0, 300, 2)}
    bad = {i: (prose(i, 6) + "!! ").upper() * 12 for i in range(1, 300, 2)}
    texts = good | bad
    texts[400] = good[0]                        # an exact copy
    texts[401] = prose(500, 200) + "\n" + notice  # the first to hold the notice
    texts[402] = prose(501, 200) + "\n" + notice
    texts |= {403: None, 404: ""}
    rows = [(i, t, "en", "s", "own column") for i, t in texts.items()]
    write(spark, tmp_path, rows + [rows[0]], [(i, int(i in good), 0) for i in range(300)])
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    library = Tokenizer.from_file(tokenizer_file())
    expected = good | {401: texts[401], 402: prose(501, 200)}
    assert {r.doc_id for r in result} == set(expected)
    for r in result:
        assert r.ids == library.encode(expected[r.doc_id], add_special_tokens=False).ids
    # One source is mixed to one and a half times its words.
    words = lambda ids: sum(len(expected[i].split()) for i in ids)
    assert abs(words(r.doc_id for r in result) / words(expected) - 1.5) < 0.05


def test_pipeline_of_an_empty_corpus(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
