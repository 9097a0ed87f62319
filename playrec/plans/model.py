"""Model jobs: examples, inputs, starting vectors, batches, scoring and training."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.functions.random import standard_normal_vector
from playrec.operators import extract as ops
from playrec.operators import model as mdl
from playrec.operators.indexing import assign_batches as batches_of
from playrec.operators.recommend import valid_vectors
from playrec.operators.training import TrainConfig, Trainer
from playrec.plans.upsert import DEFAULT_CUTOFF, instant
from playrec.sources.store import load_embeddings, save_embeddings
from playrec.sources.warehouse import Warehouse
from playrec.workspace import fresh_path, job_path, written

BATCH_SIZE = 10_000

# Per-player features as the model reads them: NULL sums are 0, values the nearest floats.
EXAMPLES_CTE = """
examples AS (
  SELECT player_id,
         [CAST(CAST(count(country) AS VARCHAR) AS FLOAT),
          CAST(CAST(coalesce(sum(round_count), 0) AS VARCHAR) AS FLOAT),
          CAST(CAST(coalesce(sum(turnover), 0) AS VARCHAR) AS FLOAT)] AS features,
         CAST(CAST(coalesce(sum(ggr), 0) AS VARCHAR) AS FLOAT) AS label
  FROM fact_play WHERE player_id IS NOT NULL GROUP BY player_id)"""

VALID_CTE = """
valid AS (
  SELECT player_id, embedding FROM player_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 50
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0)"""

# The fixed model: every weight 0.01, every bias 0, so prediction = 0.53 * (h3 + h4 + h5).
FIXED_SCORES_CTE = f"""
{EXAMPLES_CTE},
{VALID_CTE},
inputs AS (
  SELECT e.player_id, e.label,
         list_transform(list_concat(v.embedding, e.features), lambda x: x::DOUBLE) AS x
  FROM examples e JOIN valid v USING (player_id)),
scores AS (
  SELECT player_id, label,
         0.53 * (list_max(list_transform(range(1, 52),
                   lambda t: greatest(0.0, 0.01 * list_sum(x[t:t + 2]))))
               + list_max(list_transform(range(1, 51),
                   lambda t: greatest(0.0, 0.01 * list_sum(x[t:t + 3]))))
               + list_max(list_transform(range(1, 50),
                   lambda t: greatest(0.0, 0.01 * list_sum(x[t:t + 4]))))) AS prediction
  FROM inputs)"""


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.training_examples(ops.player_features(Warehouse(spark, data_dir).fact_play))


TRAINING_EXAMPLES_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT player_id, features, label FROM examples
"""


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _examples(spark, data_dir)


MODEL_INPUTS_SQL = f"""
WITH {EXAMPLES_CTE}, {VALID_CTE}
SELECT e.player_id, list_concat(v.embedding, e.features) AS input
FROM examples e JOIN valid v USING (player_id)
"""


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = valid_vectors(Warehouse(spark, data_dir).player_vectors)
    return mdl.model_inputs(_examples(spark, data_dir), vectors).select("player_id", "input")


def init_embeddings(spark: SparkSession, data_dir: str, dim: int = 50,
                    seed: int = 1) -> DataFrame:
    """Seeded N(0, 1) starting vectors for every player to embed."""
    players = ops.example_players(Warehouse(spark, data_dir).fact_play)
    return players.select("player_id",
                          standard_normal_vector(seed, F.col("player_id"), dim).alias("embedding"))


ASSIGN_BATCHES_SQL = """
SELECT player_id, row_number() OVER (ORDER BY player_id) - 1 AS position,
       (row_number() OVER (ORDER BY player_id) - 1) // 10000 AS batch_id
FROM (SELECT DISTINCT player_id FROM fact_play WHERE player_id IS NOT NULL)
"""


def assign_batches(spark: SparkSession, data_dir: str,
                   batch_size: int = BATCH_SIZE) -> DataFrame:
    players = written(ops.example_players(Warehouse(spark, data_dir).fact_play), "players")
    return batches_of(players, batch_size).select("player_id", "position", "batch_id")


EPOCH_LOSS_SQL = f"""
WITH {EXAMPLES_CTE},
batched AS (
  SELECT label, (row_number() OVER (ORDER BY player_id) - 1) // 10000 AS batch_id
  FROM examples),
per_batch AS (SELECT batch_id, avg(abs(0.0 - label::DOUBLE)) AS batch_loss
              FROM batched GROUP BY batch_id)
SELECT avg(batch_loss) AS loss, count(*) AS n_batches FROM per_batch
"""


def epoch_loss(spark: SparkSession, data_dir: str, prediction: float = 0.0,
               batch_size: int = BATCH_SIZE) -> DataFrame:
    """Loss of a constant prediction, reported the way training reports it."""
    batched = batches_of(written(_examples(spark, data_dir), "examples"), batch_size)
    return mdl.batch_mean_loss(batched.withColumn("prediction", F.lit(float(prediction))))


SCORE_GGR_SQL = f"""
WITH {FIXED_SCORES_CTE}
SELECT player_id, prediction FROM scores
"""


def _fixed_model() -> mdl.ConvRegressor:
    return mdl.ConvRegressor()


def score_ggr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted revenue under the fixed model (all weights 0.01, biases 0)."""
    model = _fixed_model()
    return mdl.score(model_inputs(spark, data_dir), model.constant(0.01, 0.0), model)


EVALUATE_FIXED_MODEL_SQL = f"""
WITH {FIXED_SCORES_CTE},
batched AS (SELECT *, (row_number() OVER (ORDER BY player_id) - 1) // 10000 AS batch_id
            FROM scores),
per_batch AS (SELECT batch_id, avg(abs(prediction - label::DOUBLE)) AS batch_loss
              FROM batched GROUP BY batch_id)
SELECT avg(batch_loss) AS loss, count(*) AS n_batches FROM per_batch
"""


def evaluate_fixed_model(spark: SparkSession, data_dir: str,
                         batch_size: int = BATCH_SIZE) -> DataFrame:
    """Evaluation-mode loss of the fixed model: no parameter changes."""
    model = _fixed_model()
    vectors = valid_vectors(Warehouse(spark, data_dir).player_vectors)
    return mdl.evaluate_model(_examples(spark, data_dir), vectors, model.constant(0.01, 0.0),
                              batch_size, model)


def _trainer(spark: SparkSession, data_dir: str, name: str, cfg: TrainConfig) -> Trainer:
    return Trainer(spark, job_path(spark, data_dir, "training", name, cfg.fingerprint()), cfg)


def _losses(spark: SparkSession, epochs: list[dict]) -> DataFrame:
    return spark.createDataFrame([(int(e["epoch"]), float(e["train_loss"])) for e in epochs],
                                 "epoch int, train_loss double")


def train_ggr_model(spark: SparkSession, data_dir: str, epochs: int = 1) -> DataFrame:
    """Train, save vectors and shared weights with their optimiser state; one loss per epoch."""
    trainer = _trainer(spark, data_dir, "ggr_model", TrainConfig(epochs=epochs))
    done = trainer.run(_examples(spark, data_dir))
    save_embeddings(trainer.vectors(), trainer._path("vectors"))
    return _losses(spark, done)


def train_multi_epoch(spark: SparkSession, data_dir: str, epochs: int = 5) -> DataFrame:
    """Several epochs, each continuing from the last; a rerun resumes after the last
    complete epoch. Writes the final player vectors."""
    trainer = _trainer(spark, data_dir, "multi_epoch", TrainConfig(epochs=epochs))
    done = trainer.run(_examples(spark, data_dir))
    save_embeddings(trainer.vectors(), trainer._path("vectors"))
    return _losses(spark, done)


def embed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned vectors, one per player, from the player features; written as a table."""
    trainer = _trainer(spark, data_dir, "embed_players", TrainConfig())
    done = trainer.run(_examples(spark, data_dir))
    for e in done:
        print(f"epoch {e['epoch']} train loss {e['train_loss']:.6f}")
    path = fresh_path(spark, "player_vectors")
    save_embeddings(trainer.vectors(), path)
    return load_embeddings(spark, path)


HOLDOUT_FROM = 20220101


def ggr_model_holdout(spark: SparkSession, data_dir: str, split_day: int = HOLDOUT_FROM) -> DataFrame:
    """Train on the plays of days before ``split_day``, then predict the revenue of the days from
    it on, for players of both parts, with vectors and weights unchanged. One row compares the
    loss with that of always predicting the earlier players' median revenue."""
    plays = Warehouse(spark, data_dir).fact_play.where("date_id is not null and player_id is not null")
    examples = lambda part: written(mdl.training_examples(ops.player_features(part)), "holdout-examples")
    earlier, later = examples(plays.where(F.col("date_id") < split_day)), examples(plays.where(F.col("date_id") >= split_day))
    both = later.join(earlier.select("player_id"), "player_id", "left_semi")
    n_players = both.count()
    columns = "n_players bigint, model_loss double, constant_loss double"
    if not n_players:
        return spark.createDataFrame([(0, None, None)], columns)
    trainer = _trainer(spark, data_dir, f"before-{split_day}", TrainConfig())
    weights = trainer.run(earlier)[-1]["theta"]
    model_loss = mdl.evaluate_model(both, trainer.vectors(), weights, BATCH_SIZE, trainer.cfg.model).first().loss
    guessed = batches_of(written(both, "holdout-players"), BATCH_SIZE).withColumn(
        "prediction", F.lit(mdl.exact_median(earlier, "label")))
    return spark.createDataFrame([(n_players, model_loss, mdl.batch_mean_loss(guessed).first().loss)], columns)


def embed_new_players(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Vectors for players who appeared since the last training, learned from their own plays under
    its unchanged weights; all earlier vectors stay as they are. (player_id, embedding, is_new)."""
    plays = Warehouse(spark, data_dir).fact_play.where("player_id is not null")
    known = plays.where(F.col("loaded_at") < instant(cutoff))
    stamp = f"{cutoff.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    old = written(mdl.training_examples(ops.player_features(known)), "known-examples")
    new = written(mdl.training_examples(ops.player_features(
        plays.join(old.select("player_id"), "player_id", "left_anti"))), "new-examples")
    path, cfg, weights = fresh_path(spark, "all_player_vectors"), TrainConfig(), None
    spark.createDataFrame([], "player_id bigint, embedding array<float>, is_new boolean").write.parquet(path)
    for name, examples, is_new in ((f"known-{stamp}", old, False), (f"new-{stamp}", new, True)):
        if examples.isEmpty():
            continue
        trainer = Trainer(spark, job_path(spark, data_dir, "training", name, cfg.fingerprint()), cfg, weights)
        last = trainer.run(examples)[-1]
        weights = weights or last["theta"]
        vectors = trainer.vectors()
        vectors.withColumn("is_new", F.lit(is_new)).write.mode("append").parquet(path)
        if is_new:
            after = mdl.evaluate_model(examples, vectors, weights, cfg.batch_size, cfg.model).first().loss
            print(f"new players: mean absolute error {last['train_loss']:.6f} before learning, {after:.6f} after")
    return spark.read.parquet(path)
