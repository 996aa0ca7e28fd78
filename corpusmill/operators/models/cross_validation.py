"""Cross-validation for a pipeline of named MLlib stages that ends in a binary logistic regression.

Every stage is refitted in each fold, so validation data never leaks into fitted state, including vocabularies.
MLlib's CrossValidator fits the whole pipeline for each candidate and keeps only averages. Here, candidates share fitted
stages up to the first stage whose parameters differ, and every fold's model and metrics are retained.
"""

import json
import statistics
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, product
from typing import Any

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from corpusmill.core.runtime import cached, run_concurrently
from corpusmill.operators.models.linear_models import with_mllib_decision
from corpusmill.operators.models.metrics import classification_metrics

Stages = Mapping[str, Estimator | Transformer]
# Parameter values keyed by ``<stage>.<parameter>``.
Settings = Mapping[str, Any]


@dataclass(frozen=True)
class Trial:
    """A candidate's ``stages`` fitted with one fold held out, and its :func:`.classification_metrics` on that fold."""

    candidate: int
    fold: int
    stages: dict[str, Transformer]
    metrics: Row


def parse_grid(axes: Sequence[str]) -> list[Settings]:
    """Expand axes such as ``text.size=150,600`` into a parameter grid. Values are JSON; the last axis varies fastest."""
    param_values = {
        name: json.loads(f"[{raw_values}]")
        for name, _, raw_values in (axis.partition("=") for axis in axes)
    }
    if not all(param_values.values()):
        raise ValueError("write each axis as <stage>.<parameter>=<value>,<value>,...")
    return [
        dict(zip(param_values, combination))
        for combination in product(*param_values.values())
    ]


def configure_stages(stages: Stages, settings: Settings) -> Stages:
    """Return copies of the stages with the settings applied."""
    copies = {name: stage.copy() for name, stage in stages.items()}
    for setting, value in settings.items():
        name, _, parameter = setting.partition(".")
        if name not in copies or not copies[name].hasParam(parameter):
            raise ValueError(
                f"{setting} is no parameter of the stages {', '.join(stages)}"
            )
        copies[name].set(copies[name].getParam(parameter), value)
    return copies


def as_pipeline(stages: Stages) -> Pipeline:
    """Build an MLlib pipeline from the stages, preserving their order."""
    return Pipeline(stages=list(stages.values()))


def split_fixed_stages(
    stages: Stages, candidates: Sequence[Settings]
) -> tuple[Stages, Stages]:
    """Split the stages into the leading untuned transformers, which can run once for all folds, and the rest."""
    tuned_names = {
        setting.partition(".")[0] for settings in candidates for setting in settings
    }
    stage_items = list(stages.items())
    split_index = next(
        i
        for i, (name, stage) in enumerate(stage_items)
        if name in tuned_names or isinstance(stage, Estimator)
    )
    return dict(stage_items[:split_index]), dict(stage_items[split_index:])


def cross_validate(
    stages: Stages,
    candidates: Sequence[Settings],
    df: DataFrame,
    label_col: str,
    n_folds: int,
    max_concurrent_folds: int = 3,
) -> list[list[Trial]]:
    """Return each candidate's trials in fold order. ``df`` needs a zero-based ``fold`` column with no empty folds."""
    candidate_stages = [configure_stages(stages, settings) for settings in candidates]

    def fit_remaining_stages(
        fold: int,
        candidate_ids: list[int],
        fitted: dict[str, Transformer],
        transformed: DataFrame,
    ) -> list[Trial]:
        """Fit the remaining stages for candidates that share the already ``fitted`` stages."""
        is_held_out = col("fold") == fold
        if len(fitted) == len(stages):
            metrics = evaluate_predictions(transformed.filter(is_held_out), label_col)
            return [
                Trial(candidate_id, fold, fitted, metrics)
                for candidate_id in candidate_ids
            ]

        def fit_next_stage(group: list[int]) -> list[Trial]:
            stage = candidate_stages[group[0]][stage_name].copy()
            model = (
                stage.fit(transformed.filter(~is_held_out))
                if isinstance(stage, Estimator)
                else stage
            )
            return fit_remaining_stages(
                fold, group, {**fitted, stage_name: model}, model.transform(transformed)
            )

        stage_name = list(stages)[len(fitted)]
        groups = defaultdict(list)
        for candidate_id in candidate_ids:
            groups[
                repr(
                    [
                        item
                        for item in candidates[candidate_id].items()
                        if item[0].startswith(f"{stage_name}.")
                    ]
                )
            ].append(candidate_id)
        with cached(transformed) if len(groups) > 1 else nullcontext():
            return [
                *chain(
                    *run_concurrently(
                        df.sparkSession,
                        *[partial(fit_next_stage, group) for group in groups.values()],
                    )
                )
            ]

    fold_tasks = [
        partial(fit_remaining_stages, fold, list(range(len(candidates))), {}, df)
        for fold in range(n_folds)
    ]
    trials = [
        *chain(
            *run_concurrently(
                df.sparkSession, *fold_tasks, at_once=max_concurrent_folds
            )
        )
    ]
    return [
        [trial for trial in trials if trial.candidate == candidate_id]
        for candidate_id in range(len(candidates))
    ]


def evaluate_predictions(predictions: DataFrame, label_col: str) -> Row:
    """Compute :func:`.classification_metrics` on the labelled rows of a pipeline's output."""
    return classification_metrics(
        with_mllib_decision(predictions), [], label_col
    ).first()


def accuracy_over_folds(trials: Sequence[Trial]) -> tuple[float, float]:
    """Return the mean accuracy and its sample standard deviation, using exact fractions so rounding cannot break ties."""
    accuracies = [
        Fraction(trial.metrics.tp + trial.metrics.tn, trial.metrics.n)
        for trial in trials
    ]
    return float(statistics.mean(accuracies)), statistics.stdev(accuracies)
