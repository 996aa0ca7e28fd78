"""Tests for the MLlib pipeline stages, cross-validation and the two jobs that persist a full pipeline."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from corpusmill import cli
from corpusmill.core.rows import create_local_dataframe
from corpusmill.jobs import review_cross_validation
from corpusmill.operators.models.features import with_dense_features
from corpusmill.operators.models.review_pipeline import (
    review_scores,
    build_sentiment_stages,
)
from corpusmill.operators.models.sentiment import label_reviews
from corpusmill.plans import reviews
from corpusmill.plans.inputs import load_lexicon, load_reviews
from corpusmill.sources.csv_ranges import write_csv_file
from corpusmill.sources.tables import SCHEMAS
from corpusmill.sources.versions import current_version_path
from tests.support import collect_sorted_rows, word_rows, write_table


def digest_word(key, word_index):
    return int(
        hashlib.md5(f"324:{key}".encode()).hexdigest()[
            8 * word_index : 8 * word_index + 8
        ],
        16,
    )


def test_reloaded_pipeline_reproduces_review_features(spark, awkward_tables, tmp_path):
    *stages, _ = build_sentiment_stages(load_lexicon(spark, awkward_tables)).values()
    labeled_df = label_reviews(load_reviews(spark, awkward_tables))
    Pipeline(stages=stages).fit(labeled_df.where("split = 'train'")).save(
        f"{tmp_path}/model"
    )
    encoded_df = with_dense_features(
        PipelineModel.load(f"{tmp_path}/model").transform(labeled_df)
    )
    expected_df = reviews.review_features(spark, awkward_tables)
    assert collect_sorted_rows(
        encoded_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_tuning_query_reports_fold_metrics_and_selects_best_model(spark, large_tables):
    results = (
        reviews.review_tuning_job(spark, large_tables)
        .toPandas()
        .sort_values(["candidate", "fold"])
    )
    cleaned_pdf = reviews.clean_reviews(spark, large_tables).toPandas()
    cv_pdf = pd.read_parquet(f"{large_tables}/reviews.parquet").merge(cleaned_pdf)
    cv_pdf = cv_pdf[
        cv_pdf.is_positive.isin([0, 1])
        & (cv_pdf.review_id.map(lambda key: digest_word(key, 0) % 10) != 9)
    ]
    folds = cv_pdf.review_id.map(lambda key: digest_word(key, 1) % 5)
    grid = [(size, penalty) for size in (150, 600) for penalty in (0.0001, 0.01, 1)]
    assert list(zip(results.text_size, results.penalty, results.fold)) == [
        (*params, fold) for params in grid for fold in range(5)
    ]
    for row in results.itertuples():
        train_pdf = cv_pdf[folds != row.fold]
        counts = Counter(
            term
            for text in train_pdf.text_clean
            for term in set(re.findall(r"\w{2,}", text))
        )
        assert list(row.text_terms) == sorted(
            sorted(counts, key=lambda term: (-counts[term], term))[: row.text_size]
        )
        assert (row.n_fit, row.n_held) == (len(train_pdf), len(cv_pdf) - len(train_pdf))
        assert row.votes_mean == pytest.approx(train_pdf.log_votes.mean())

    for column, statistic in (("mean_accuracy", "mean"), ("sd_accuracy", "std")):
        np.testing.assert_allclose(
            results[column], results.groupby("candidate").accuracy.transform(statistic)
        )
    assert (
        results.chosen.sum() == 5
        and (results.mean_accuracy[results.chosen] == results.mean_accuracy.max()).all()
    )
    assert (
        results.test_accuracy.notna() == results.chosen
    ).all() and results.test_accuracy.max() >= 0.78


def test_cross_validation_accepts_custom_grid_and_selects_simplest_model_on_tie(
    spark, tmp_path
):
    texts = ["It was awful", "The loveliest thing"]
    rows = [
        (i, f"{texts[i % 2]}\nreally", None, True, i, None, i % 2 if i < 90 else None)
        for i in range(100)
    ]
    write_csv_file(
        create_local_dataframe(spark, rows, SCHEMAS["reviews"]),
        f"{tmp_path}/reviews.csv",
    )
    lexicon_path = write_table(tmp_path, "lexicon", word_rows("stop", "the"))
    path_args = [
        f"--reviews={tmp_path}/reviews.csv",
        f"--lexicon={lexicon_path}",
        f"--output={tmp_path}/out",
    ]
    grid = ["classifier.regParam=0.02,0", "text.size=9,7"]
    cli.main(["review-cross-validation", *path_args, "--n-folds=2", "--grid", *grid])

    version_dir = current_version_path(spark, f"{tmp_path}/out")
    report_df = review_cross_validation.report(spark, version_dir)
    assert collect_sorted_rows(
        report_df.select("candidate", "mean_accuracy").distinct()
    ) == [(candidate, 1.0) for candidate in range(4)]
    assert (
        collect_sorted_rows(
            report_df.where("chosen").select("classifier_regParam", "text_size")
        )
        == [(0.02, 7)] * 2
    )
    scores_df = spark.read.parquet(f"{version_dir}/scores").select(
        "review_id", "predicted"
    )
    assert sorted(collect_sorted_rows(scores_df)) == [
        (i, 1 - i % 2) for i in range(100)
    ]
    unseen_df = create_local_dataframe(
        spark, [(0, "AWFUL!", *[None] * 5)], SCHEMAS["reviews"]
    )
    assert (
        review_scores(PipelineModel.load(f"{version_dir}/model").transform(unseen_df))
        .first()
        .predicted
        == 1
    )
