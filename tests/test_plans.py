"""Physical plans keep the properties the jobs rely on at scale: scans read only their
columns with filters pushed into Parquet, dimensions are broadcast, and the fact side
is shuffled once."""

from playrec.operators import extract as ops
from playrec.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fact_scan(plan: str) -> str:
    return next(line for line in plan.splitlines()
                if "FileScan parquet" in line and "fact_play" in line)


def test_features_read_only_their_columns(spark, sf001):
    scan = _fact_scan(_plan(ops.player_features(Warehouse(spark, sf001).fact_play)))
    assert "ReadSchema: struct<player_id:bigint,country:string,turnover:decimal(18,2)," \
           "ggr:decimal(18,4),round_count:bigint>" in scan


def test_game_lists_broadcast_the_dimensions_and_push_filters(spark, sf001):
    w = Warehouse(spark, sf001)
    plan = _plan(ops.player_game_lists(w.fact_play, w.dim_game, w.dim_provider))
    scan = _fact_scan(plan)
    assert "IsNotNull(player_id)" in scan and "IsNotNull(game_id)" in scan
    assert "ReadSchema: struct<player_id:bigint,game_id:bigint>" in scan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_daily_counts_shuffle_the_facts_once(spark, sf001):
    plan = _plan(ops.daily_play_counts(Warehouse(spark, sf001).fact_play))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_neighbour_search_has_no_cross_join(spark):
    from playrec.operators.neighbors import knn_exact
    from tests import builders
    vectors = builders.vectors(spark, [(i, [float(i), 0.0]) for i in range(40)])
    plan = _plan(knn_exact(vectors, vectors, 5, block_rows=8))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "FlatMapCoGroupsInPandas" in plan


def test_approximate_search_copies_no_vector_for_each_probed_cell(spark):
    from playrec.operators.approximate import knn_ivf
    from tests import builders
    vectors = builders.vectors(spark, [(i, [float(i), 0.0]) for i in range(40)])
    plan = _plan(knn_ivf(vectors, vectors, 5)[0])
    assert "FlatMapCoGroupsInPandas" in plan and "Join" not in plan
