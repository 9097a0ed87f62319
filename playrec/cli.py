"""Run one named job over a folder of warehouse tables.

    python -m playrec.cli JOB DATA_DIR [--output PATH] [--show N]

With ``--output`` the job's rows are written there as Parquet (replacing what was
there); otherwise the first ``--show`` rows are printed. ``python -m playrec.cli
--list`` names the jobs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from playrec.plans import campaigns, extract, model, pipeline, recommend, stores, upsert

JOBS = {
    "player_game_party": extract.player_game_party,
    "first_party_games": extract.first_party_games,
    "player_features": extract.player_features,
    "daily_play_counts": extract.daily_play_counts,
    "first_party_daily_play_counts": extract.first_party_daily_play_counts,
    "player_game_pairs": extract.player_game_pairs,
    "player_game_lists": extract.player_game_lists,
    "player_count": extract.player_count,
    "active_players": extract.active_players,
    "unmatched_plays": extract.unmatched_plays,
    "duplicate_game_keys": extract.duplicate_game_keys,
    "first_party_providers": extract.first_party_providers,
    "normalize_party": extract.normalize_party,
    "drop_incomplete_plays": extract.drop_incomplete_plays,
    "plays_with_provider": extract.plays_with_provider,
    "flag_first_party": extract.flag_first_party,
    "first_party_plays": extract.first_party_plays,
    "late_load_profile": extract.late_load_profile,
    "provider_revenue_share": extract.provider_revenue_share,
    "lapsed_players": extract.lapsed_players,
    "replayed_plays": extract.replayed_plays,
    "invalid_vectors": recommend.invalid_vectors,
    "index_players": recommend.index_players,
    "neighbor_corpus": recommend.neighbor_corpus,
    "positions_as_written": recommend.positions_as_written,
    "knn_exact": recommend.knn_exact,
    "knn_approximate": recommend.knn_approximate,
    "select_neighbors": recommend.select_neighbors,
    "select_neighbors_as_written": recommend.select_neighbors_as_written,
    "shared_games": recommend.shared_games,
    "neighbor_candidates": recommend.neighbor_candidates,
    "neighbor_candidates_as_written": recommend.neighbor_candidates_as_written,
    "accumulate_candidates": recommend.accumulate_candidates,
    "recommend_games": recommend.recommend_games,
    "recommend_games_as_written": recommend.recommend_games_as_written,
    "recommend_games_approximate": recommend.recommend_games_approximate,
    "recommendation_coverage": recommend.recommendation_coverage,
    "recommendation_holdout_hit_rate": recommend.recommendation_holdout_hit_rate,
    "training_examples": model.training_examples,
    "model_inputs": model.model_inputs,
    "init_embeddings": model.init_embeddings,
    "assign_batches": model.assign_batches,
    "epoch_loss": model.epoch_loss,
    "score_ggr": model.score_ggr,
    "evaluate_fixed_model": model.evaluate_fixed_model,
    "train_ggr_model": model.train_ggr_model,
    "train_multi_epoch": model.train_multi_epoch,
    "embed_players": model.embed_players,
    "embed_new_players": model.embed_new_players,
    "ggr_model_holdout": model.ggr_model_holdout,
    "player_segments": campaigns.player_segments,
    "fallback_recommendations": campaigns.fallback_recommendations,
    "operator_recommendation_feed": campaigns.operator_recommendation_feed,
    "recommendation_changes": campaigns.recommendation_changes,
    "games_played_together": campaigns.games_played_together,
    "first_party_entry_games": campaigns.first_party_entry_games,
    "extract_tables": pipeline.extract_tables,
    "recommend_from_warehouse": pipeline.recommend_from_warehouse,
    "rerun_on_new_plays": pipeline.rerun_on_new_plays,
    "player_features_csv_roundtrip": stores.player_features_csv_roundtrip,
    "game_list_text_roundtrip": stores.game_list_text_roundtrip,
    "embedding_store_roundtrip": stores.embedding_store_roundtrip,
    "recommendation_store_roundtrip": stores.recommendation_store_roundtrip,
    "player_features_upsert": upsert.player_features_upsert,
    "daily_play_counts_upsert": upsert.daily_play_counts_upsert,
    "player_game_lists_upsert": upsert.player_game_lists_upsert,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playrec.cli", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="JOB")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="name the jobs and stop")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = SparkSession.builder.appName(f"playrec {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
