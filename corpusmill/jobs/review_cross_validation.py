"""Select a sentiment pipeline by cross-validation on review CSV files of any size.

Outputs: results for all ``folds`` and ``candidates``; the best ``model``, an MLlib ``PipelineModel`` that takes
raw reviews; and its ``scores`` for every review. Before publishing, the job checks that the saved model produces
the same scores in streaming and batch mode. If any fold is empty, the result tables are empty and no model is saved.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from corpusmill.core.rows import create_local_dataframe
from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import materialize, scratch_path, write_and_reload
from corpusmill.functions.numbers import TEST, assign_fold
from corpusmill.operators.models.cross_validation import (
    Settings,
    Trial,
    accuracy_over_folds,
    as_pipeline,
    configure_stages,
    cross_validate,
    evaluate_predictions,
    parse_grid,
    split_fixed_stages,
)
from corpusmill.operators.models.linear_models import in_full_tasks
from corpusmill.operators.models.review_pipeline import (
    review_scores,
    build_sentiment_stages,
)
from corpusmill.operators.models.sentiment import LABEL, label_reviews
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.sources.csv_ranges import read_csv_in_ranges
from corpusmill.sources.tables import SCHEMAS
from corpusmill.sources.versions import publish
from corpusmill.streaming import scoring
from corpusmill.streaming.arrivals import backfill

PARAM_GRID = ("text.size=150,600", "classifier.regParam=0.0001,0.01,1.0")
SCORE_TOLERANCE = 1e-9

_FOLDS_SCHEMA = (
    "candidate int, fold int, n_fit bigint, n_held bigint, votes_mean double, text_terms array<string>, "
    "accuracy double, log_loss double"
)
_CANDIDATES_SCHEMA = "candidate int, mean_accuracy double, sd_accuracy double, chosen boolean, test_accuracy double"


def run(
    spark: SparkSession,
    reviews: str,
    lexicon: str,
    output: str,
    grid: Sequence[str] = PARAM_GRID,
    n_folds: int = 5,
) -> str:
    """Cross-validate a ``<stage>.<parameter>=<values>`` grid on the non-test reviews and refit the best candidate."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    candidates = parse_grid(grid)
    fixed_stages, trainable_stages = split_fixed_stages(
        build_sentiment_stages(Lexicon.read(spark, lexicon)), candidates
    )
    staging_path = scratch_path(spark, "reviews")
    raw_df = write_and_reload(
        read_csv_in_ranges(spark, reviews, SCHEMAS["reviews"]), staging_path
    )

    labelled_df = (
        label_reviews(raw_df)
        .dropna(subset=LABEL)
        .withColumn("fold", assign_fold(col("review_id"), n_folds))
    )
    prepared_df = materialize(
        PipelineModel(list(fixed_stages.values())).transform(labelled_df), "prepared"
    )
    cv_df = prepared_df.filter(col("split") != TEST)
    test_df = prepared_df.filter(col("split") == TEST)
    fold_sizes = dict(cv_df.groupBy("fold").count().collect())
    with publish(spark, output) as version_dir:
        if len(fold_sizes) < n_folds:
            _write_results(spark, version_dir, candidates, [], None, None)
            return version_dir
        cv_df = in_full_tasks(cv_df, sum(fold_sizes.values()))
        trials = cross_validate(trainable_stages, candidates, cv_df, LABEL, n_folds)
        best_index = max(
            range(len(candidates)),
            key=lambda index: _model_selection_key(trials[index]),
        )
        best_model = as_pipeline(
            configure_stages(trainable_stages, candidates[best_index])
        ).fit(cv_df)
        PipelineModel([*fixed_stages.values(), *best_model.stages]).save(
            f"{version_dir}/model"
        )
        test_accuracy = evaluate_predictions(
            best_model.transform(test_df), LABEL
        ).accuracy
        run_concurrently(
            spark,
            lambda: _write_results(
                spark, version_dir, candidates, trials, best_index, test_accuracy
            ),
            lambda: _write_scores(raw_df, staging_path, version_dir),
        )
    return version_dir


def report(spark: SparkSession, version_dir: str) -> DataFrame:
    """Join a published run's per-fold results with each candidate's hyperparameters and summary metrics."""
    return spark.read.parquet(f"{version_dir}/folds").join(
        spark.read.parquet(f"{version_dir}/candidates"), "candidate"
    )


def _model_selection_key(trials: Sequence[Trial]) -> tuple[float, float, int]:
    """Rank by mean accuracy, breaking ties by stronger regularization and then by smaller vocabulary."""
    stages = trials[0].stages
    return (
        accuracy_over_folds(trials)[0],
        stages["classifier"].getRegParam(),
        -stages["text"].getOrDefault("size"),
    )


def _write_results(
    spark: SparkSession,
    version_dir: str,
    candidates: Sequence[Settings],
    trials: Sequence[Sequence[Trial]],
    best_index: int | None,
    test_accuracy: float | None,
) -> None:
    fold_rows = [
        (
            trial.candidate,
            trial.fold,
            sum(fold_trial.metrics.n for fold_trial in candidate_trials)
            - trial.metrics.n,
            trial.metrics.n,
            trial.stages["scaler"].features()["log_votes"].mean,
            trial.stages["text"].getOrDefault("vocabulary"),
            trial.metrics.accuracy,
            trial.metrics.log_loss,
        )
        for candidate_trials in trials
        for trial in candidate_trials
    ]
    create_local_dataframe(spark, fold_rows, _FOLDS_SCHEMA).coalesce(1).write.parquet(
        f"{version_dir}/folds"
    )

    summary_rows = [
        (
            index,
            *accuracy_over_folds(candidate_trials),
            index == best_index,
            test_accuracy if index == best_index else None,
        )
        for index, candidate_trials in enumerate(trials)
    ]
    params_table = pa.Table.from_pylist(
        [{"candidate": index, **params} for index, params in enumerate(candidates)]
    )
    params_df = spark.createDataFrame(
        params_table.rename_columns(
            [name.replace(".", "_") for name in params_table.column_names]
        )
    )
    create_local_dataframe(spark, summary_rows, _CANDIDATES_SCHEMA).join(
        params_df, "candidate"
    ).write.parquet(f"{version_dir}/candidates")


def _write_scores(raw_df: DataFrame, staging_path: str, version_dir: str) -> None:
    spark = raw_df.sparkSession
    model_path = f"{version_dir}/model"
    stream_output_path = scratch_path(spark, "stream")
    batch_scores_df, _ = run_concurrently(
        spark,
        lambda: write_and_reload(
            review_scores(PipelineModel.load(model_path).transform(raw_df)),
            f"{version_dir}/scores",
        ),
        lambda: scoring.score_by_pipeline(
            spark, backfill(spark, staging_path, 2), model_path, stream_output_path
        ).awaitTermination(),
    )
    signed_scores_df = batch_scores_df.withColumn("sign", lit(1)).union(
        scoring.results(spark, stream_output_path).withColumn("sign", lit(-1))
    )
    is_mismatch = (F.sum("sign") != 0) | (
        F.abs(F.sum(col("sign") * col("score"))) > SCORE_TOLERANCE
    )
    if (
        not signed_scores_df.groupBy("review_id")
        .agg(is_mismatch.alias("differs"))
        .filter("differs")
        .isEmpty()
    ):
        raise RuntimeError(f"{model_path} scores a stream differently from a table")
