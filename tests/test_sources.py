"""Stores, CSV layouts and game-list text."""

import math
import struct
import uuid

import pytest
from pyspark.sql import functions as F

from playrec.functions.lists import format_game_list, parse_game_list
from playrec.operators.indexing import index_by
from playrec.sources import csv, store
from playrec.workspace import work_path
from tests import builders


def _fresh(spark, name):
    return work_path(spark, "tests", name, uuid.uuid4().hex)


def test_parse_game_lists(spark):
    texts = ["[10, 11]", "[10.0, 11.0]", " [ 10 ,11 ] ", "[5012]", "[]",
             "[9007199254740993, 1]", "[10.5]", "[ten]", "[10, 11", "10, 11]",
             "[99999999999999999999]", "[1.000]", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_game_list(F.col("t"))).collect()]
    assert got == [[10, 11], [10, 11], [10, 11], [5012], [], [9007199254740993, 1], None,
                   None, None, None, None, [1], None]


def test_game_list_text_round_trip(spark):
    lists = builders.lists(spark, [(1, [5012, 7301]), (2, [9007199254740993]), (3, [4])])
    path = _fresh(spark, "lists")
    csv.write_game_lists_csv(lists, path)
    csv.write_game_lists_csv(lists, path)
    back = sorted((r[0], list(r[1])) for r in csv.read_game_lists_csv(spark, path).collect())
    assert back == [(1, [5012, 7301]), (2, [9007199254740993]), (3, [4])]
    text = lists.select(format_game_list(F.col("games"))).orderBy(F.lit(1)).collect()
    assert "[5012, 7301]" in {r[0] for r in text}


def test_csv_keeps_null_apart_from_empty_text(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "x")], "id bigint, s string")
    path = _fresh(spark, "text")
    csv.write_csv(df, path)
    back = dict(csv.read_csv(spark, path, df.schema).collect())
    assert back == {1: None, 2: "", 3: "x"}


def _bits(x):
    return struct.pack(">f", x)


def test_vectors_round_trip_bit_for_bit(spark):
    rows = [(1, [float("nan"), -0.0, 1.5]), (2, [0.0] * 49), (3, [math.inf, -1e-45])]
    vectors = builders.vectors(spark, rows)
    path = _fresh(spark, "vectors")
    store.save_embeddings(vectors, path)
    store.save_embeddings(vectors, path)
    back = {r[0]: r[1] for r in store.load_embeddings(spark, path).collect()}
    assert len(back) == 3
    for player, values in rows:
        assert [_bits(v) for v in back[player]] == [_bits(v) for v in values]


def test_exported_layout(spark, tmp_path_factory):
    # Made-up rows in the legacy export layout: index column, its names, 15.0 forms.
    lines = [",Player_DWID,CountryPlayer,GGR,Turnover,RoundCount",
             "0,1,3,8.0,43.0,15.0",
             "1,2,3,2.5,11.0,7",
             "2,3,0,,,",
             "3,,1,-2.1234,2.0,1.0"]
    path = _fresh(spark, "exported")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)
    got = {r[0]: tuple(r[1:]) for r in csv.read_exported_csv(spark, path, "player_features")
           .collect()}
    assert str(got[1][1]) == "8.0000" and got[1][3] == 15
    assert got[3] == (0, None, None, None)
    assert str(got[None][1]) == "-2.1234" and got[None][3] == 1


@pytest.mark.parametrize("range_rows", [3, 50, 10_000])
def test_positions_are_dense_and_ordered(spark, range_rows):
    keys = spark.createDataFrame([(k,) for k in [7, 1, 99, 3, 1000, 42, 5, 6, 8, 2, 11]],
                                 "player_id bigint")
    got = sorted((r["position"], r["player_id"])
                 for r in index_by(keys, range_rows=range_rows).collect())
    assert [p for p, _ in got] == list(range(11))
    assert [k for _, k in got] == sorted([7, 1, 99, 3, 1000, 42, 5, 6, 8, 2, 11])


def test_many_rows_are_numbered_in_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = index_by(spark.range(0, 600_000).withColumnRenamed("id", "player_id"))
        tasks = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        last = rows.agg(F.max("position"), F.countDistinct("position")).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 1 and tuple(last) == (599_999, 600_000)
