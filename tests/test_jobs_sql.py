"""Model, store and maintained-table jobs against the same questions asked of DuckDB."""

import pytest

from playrec.plans import model


def test_trained_vectors_are_finite_and_repeatable(spark, sf0001):
    import math
    first = {r[0]: list(r[1]) for r in model.embed_players(spark, sf0001).collect()}
    assert first and all(len(v) == 50 and all(math.isfinite(x) for x in v)
                         for v in first.values())
    losses = model.train_ggr_model(spark, sf0001).collect()
    assert len(losses) == 1 and math.isfinite(losses[0]["train_loss"])
    assert losses[0]["train_loss"] >= 0
    assert model.train_ggr_model(spark, sf0001).collect() == losses
