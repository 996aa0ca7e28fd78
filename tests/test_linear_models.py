"""Tests for review features, the sentiment and helpfulness models, and the category classifier."""

import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, when

from corpusmill.core.rows import create_local_dataframe
from corpusmill.jobs import review_sentiment
from corpusmill.operators.models import metrics
from corpusmill.operators.models.sentiment import ReviewModel, label_reviews
from corpusmill.operators.models.text_classifier import (
    TextClassifier,
    classify_text,
    fit_text_classifier,
)
from corpusmill.plans import reviews
from corpusmill.sources.delimited import write_csv
from corpusmill.sources.tables import read_table, table_path
from tests.support import assert_same_rows, run_sql, collect_sorted_rows


def test_features_match_reference_implementation(spark, awkward_tables):
    scaled_by_id = {
        row["review_id"]: row
        for row in run_sql("impute_and_scale", awkward_tables).to_pylist()
    }
    expected_features = {
        review_id: [row["time_scaled"], row["votes_scaled"]]
        for review_id, row in scaled_by_id.items()
    }
    cleaned_rows = reviews.clean_reviews(spark, awkward_tables).collect()
    for field, max_terms in (("summary_clean", 50), ("text_clean", 150)):
        terms_by_id = {
            row.review_id: set(regex.findall(r"[\p{L}\p{N}_]{2,}", row[field]))
            for row in cleaned_rows
        }
        doc_freqs = Counter(
            term
            for review_id in terms_by_id
            if scaled_by_id[review_id]["split"] == "train"
            for term in terms_by_id[review_id]
        )
        vocab = sorted(
            sorted(doc_freqs, key=lambda term: (-doc_freqs[term], term))[:max_terms]
        )
        for review_id in terms_by_id:
            expected_features[review_id] += [
                term in terms_by_id[review_id] for term in vocab
            ] + [0] * (max_terms - len(vocab))
    expected_rows = [
        (review_id, scaled_by_id[review_id]["split"], np.float32(values).tolist())
        for review_id, values in expected_features.items()
    ]
    assert_same_rows(
        collect_sorted_rows(reviews.review_features(spark, awkward_tables)),
        expected_rows,
    )


def test_sentiment_model_is_accurate_on_held_out_reviews(spark, large_tables):
    scores_pdf = reviews.review_sentiment_job(spark, large_tables).toPandas()
    test_pdf = scores_pdf[(scores_pdf.split == "test") & scores_pdf.is_negative.notna()]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score > 0.5)).all()
    )
    assert (test_pdf.predicted == test_pdf.is_negative).mean() >= 0.85


def test_held_out_reviews_do_not_leak_into_saved_model(spark, awkward_tables, tmp_path):
    original_df = read_table(spark, awkward_tables, "reviews")
    is_held_out = col("split") != "train"
    altered_df = label_reviews(original_df).withColumns(
        {
            "is_positive": when(is_held_out, 1 - col("is_positive")).otherwise(
                col("is_positive")
            ),
            "review_text": when(is_held_out, "aardvark").otherwise(col("review_text")),
        }
    )
    models = []
    for name, df in (
        ("original", original_df),
        ("altered", altered_df.select(original_df.columns)),
    ):
        write_csv(df, str(tmp_path / name))
        lexicon_path = table_path(awkward_tables, "lexicon")
        version_path = review_sentiment.run(
            spark, str(tmp_path / name), lexicon_path, str(tmp_path / "output")
        )
        models.append(ReviewModel.load(spark, f"{version_path}/model.json"))
    assert models[0].features == models[1].features
    assert models[0].linear.weights == pytest.approx(models[1].linear.weights, abs=1e-6)
    assert len(models[0].linear.weights) == 202
    assert (
        spark.read.parquet(f"{version_path}/scores").dropna(subset="score").count()
        == original_df.count()
    )
    assert {
        row.split for row in spark.read.json(f"{version_path}/metrics").collect()
    } == {"validation", "test"}
    assert spark.read.json(f"{version_path}/profile").count() == len(
        original_df.columns
    )


def test_tuned_classifier_is_accurate_on_held_out_reviews(spark, large_tables):
    trials = reviews.tune_classifier(spark, large_tables).collect()
    (selected_trial,) = (row for row in trials if row.chosen)
    assert selected_trial.validation_accuracy == max(
        row.validation_accuracy for row in trials
    )
    assert selected_trial.test_accuracy >= 0.85


def test_regressor_beats_mean_baseline_on_held_out_reviews(spark, large_tables):
    predictions_pdf = reviews.train_regressor(spark, large_tables).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"].dropna()
    baseline_residuals = (
        test_pdf.target
        - predictions_pdf[predictions_pdf.split == "train"].target.mean()
    )
    assert np.isfinite(predictions_pdf.predicted).all()
    assert np.linalg.norm(
        test_pdf.target - test_pdf.predicted
    ) <= 0.95 * np.linalg.norm(baseline_residuals)


def test_classification_metrics_match_hand_computed_values(spark):
    rows = [(1, 1, 2_000.0), (1, 0, -2_000.0), (1, 0, 0.0), (0, 1, 0.0), (None, 1, 5.0)]
    scored_df = create_local_dataframe(
        spark, rows, "label int, predicted int, margin double"
    )
    assert metrics.classification_metrics(
        scored_df, [], "label", beta=2
    ).first().asDict() == pytest.approx(
        {
            "n": 4,
            "tp": 1,
            "fp": 1,
            "fn": 2,
            "tn": 0,
            "accuracy": 1 / 4,
            "precision_score": 1 / 2,
            "recall_score": 1 / 3,
            "f2": 5 / 14,
            "log_loss": (2_000 + 2 * math.log(2)) / 4,
        }
    )


def test_reloaded_category_classifier_handles_unknown_words_and_empty_texts(
    spark, tmp_path
):
    schema = "category string, words array<string>"
    train_df = create_local_dataframe(
        spark,
        [("pets", ["cat"]), ("cars", ["tyre"]), ("food", ["pie"]), ("food", [])] * 3,
        schema,
    )
    fit_text_classifier(train_df, "words", "category").save(str(tmp_path / "model"))
    unseen_df = create_local_dataframe(
        spark, [("pets", ["cat", "unicorn"]), ("cars", ["tyre"]), ("food", [])], schema
    )
    predictions_df = classify_text(
        unseen_df,
        "category",
        "words",
        TextClassifier.load(spark, str(tmp_path / "model")),
    )
    assert_same_rows(
        collect_sorted_rows(predictions_df),
        [
            ("pets", "pets", 3.3 / 4.2),
            ("cars", "cars", 3.3 / 4.2),
            ("food", "food", 0.5),
        ],
    )


def test_classifier_predicts_category_from_rarest_word_in_large_vocabulary(spark):
    schema = "category string, words array<string>"
    common_words = [f"word{i}" for i in range(6_000)]
    train_df = create_local_dataframe(
        spark,
        [
            ("usual", common_words),
            ("usual", common_words),
            ("rare", common_words),
            ("rare", [*common_words, "zebu"]),
        ],
        schema,
    )
    model = fit_text_classifier(train_df, "words", "category")
    unseen_df = create_local_dataframe(
        spark, [("rare", ["word1", "zebu"]), ("usual", ["word1"])], schema
    )
    assert all(
        row.predicted == row.category
        for row in classify_text(unseen_df, "category", "words", model).collect()
    )


def test_sentiment_job_reads_crlf_csv_and_writes_features(
    spark, awkward_tables, tmp_path
):
    header = "review_id,review_text,summary,verified,review_time,log_votes,is_positive"
    rows = [
        f'{i},"{"lovely" if i % 2 else "awful"}\nthing",,true,{i},0.5,{i % 2}'
        for i in range(40)
    ]
    (tmp_path / "reviews.csv").write_bytes(
        "".join(f"{line}\r\n" for line in [header, *rows]).encode()
    )
    lexicon_path = table_path(awkward_tables, "lexicon")
    version_path = review_sentiment.run(
        spark, str(tmp_path / "reviews.csv"), lexicon_path, str(tmp_path / "output")
    )
    scores_df = spark.read.parquet(f"{version_path}/scores")
    assert dict(scores_df.select("review_id", "predicted").collect()) == {
        i: 1 - i % 2 for i in range(40)
    }
    features_df = spark.read.parquet(f"{version_path}/features")
    assert dict(features_df.dtypes)["features"] == "array<float>"
    assert sorted(
        (row.review_id, len(row.features), row.label) for row in features_df.collect()
    ) == [(i, 202, 1.0 - i % 2) for i in range(40)]
