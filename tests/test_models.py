"""Tests that evaluate models on held-out customers or against NumPy reference implementations."""

import logging
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_table_equal, to_tuples, run_sql
from tests.samples import make_edge_case_inputs, make_sheet, write_inputs
from tierwise.jobs import campaigns
from tierwise.models import clusters, income, investors
from tierwise.operators.columns import nan_to_null
from tierwise.queries import models as queries
from tierwise.queries.common_sql import (
    N_INVESTMENTS,
    SHEET_CTES,
    SHEET_AND_UPDATES_CTES,
)
from tierwise.queries.index import get_module_queries
from tierwise.schema import INVESTMENTS, SCORES
from tierwise.sources.inputs import read_sheet, read_updates
from tierwise.tasks import run_concurrently


def read_view(input_dir, view):
    return (
        run_sql(f"{SHEET_CTES} SELECT * FROM {view}", input_dir)
        .to_pandas()
        .set_index("sheet_row")
    )


def pairwise_auc(scores, labels):
    positives, negatives = (
        scores[labels == label].dropna().to_numpy() for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def assert_split_by_customer(pdf):
    assert pdf.groupby("customer_id").split.nunique().max() == 1
    assert 0.2 < (pdf.split == "test").mean() < 0.3


@pytest.fixture(scope="module")
def cohort(spark, data_dir):
    return investors.split_cohort(read_sheet(spark, data_dir))


@pytest.fixture(scope="module")
def trained(cohort):
    return campaigns.train_models(cohort, investors.MODEL_TYPES)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("kind", investors.MODEL_TYPES)
def test_investor_model_beats_single_feature_baseline(data_dir, cohort, trained, kind):
    young_pdf = read_view(data_dir, "young")
    scored_pdf = (
        investors.score_cohort(cohort, trained[kind]).toPandas().set_index("sheet_row")
    )
    assert scored_pdf.has_investment.to_dict() == young_pdf.has_investment.to_dict()
    assert scored_pdf.probability.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.probability > 0.5)).all()
    assert_split_by_customer(scored_pdf)
    test_pdf = scored_pdf[scored_pdf.split == "test"].join(young_pdf.score_savings)
    baseline_auc = pairwise_auc(test_pdf.score_savings, test_pdf.has_investment)
    assert pairwise_auc(test_pdf.probability, test_pdf.has_investment) > baseline_auc


def test_models_learn_synthetic_signal_in_edge_case_data(spark, tmp_path):
    rows = make_edge_case_inputs(2000)[0]
    for row in rows:
        is_saver = (row["score_savings"] or 0) > 0.7
        row |= {**dict.fromkeys(INVESTMENTS), "inv_fund": int(is_saver)}
        row["income"] = row["income"] and (60_000.0 if is_saver else 20_000.0)
    input_dir = write_inputs(tmp_path, rows)
    query_names = [
        "income_model_imputation",
        *(f"young_investor_{kind}" for kind in investors.MODEL_TYPES),
    ]
    results = run_concurrently(
        spark,
        *(partial(getattr(queries, name), spark, input_dir) for name in query_names),
    )
    income_pdf, *scored_pdfs = (
        result.where("split = 'test'").toPandas() for result in results
    )
    assert pairwise_auc(income_pdf.predicted, income_pdf.income > 20_000) > 0.95
    for test_pdf in scored_pdfs:
        assert pairwise_auc(test_pdf.probability, test_pdf.has_investment) > 0.95


def test_training_is_independent_of_partitioning_and_test_rows(
    spark, data_dir, cohort, trained
):
    repartitioned_df = investors.split_cohort(
        read_sheet(spark, data_dir).repartition(3)
    )
    corrupted_columns = {
        column: F.when(F.col("split") == "train", F.col(column)).otherwise(1)
        for column in ("has_investment", "income", "score_savings")
    }
    for kind, model in campaigns.train_models(
        repartitioned_df.withColumns(corrupted_columns), trained
    ).items():
        assert_table_equal(
            *(investors.score_cohort(cohort, m) for m in (model, trained[kind]))
        )


def test_features_exclude_keys_and_label():
    assert not any(
        token in " ".join(investors.FEATURES.values())
        for token in ("inv", "_id", "_row")
    )


def test_model_report_matches_reference_metrics(cohort, trained):
    expected = []
    for kind, model in trained.items():
        test_pdf = (
            investors.score_cohort(cohort, model).where("split = 'test'").toPandas()
        )
        auc = pairwise_auc(test_pdf.probability, test_pdf.has_investment)
        for label in (0, 1):
            y_true, y_pred = (
                test_pdf.has_investment == label,
                test_pdf.predicted == label,
            )
            counts = [
                int(mask.sum())
                for mask in (
                    y_true,
                    y_true & y_pred,
                    ~y_true & y_pred,
                    y_true & ~y_pred,
                )
            ]
            precision = y_true[y_pred].mean()
            recall = y_pred[y_true].mean()
            f1 = 2 / (1 / precision + 1 / recall)
            expected.append((kind, label, *counts, precision, recall, f1, auc))
    assert_rows_equal(investors.compare_models(cohort, trained), expected)


def test_savings_score_is_top_feature_in_tree_models(spark, trained):
    importance_pdf = investors.get_feature_importance(spark, trained).toPandas()
    assert importance_pdf.groupby("model").importance.sum().to_dict() == pytest.approx(
        {"forest": 1, "boosted": 1}
    )
    assert set(importance_pdf[importance_pdf.place == 1].feature) == {"score_savings"}


def test_leads_are_scored_by_the_saved_model(spark, folder):
    prospects_sql = f"""{SHEET_AND_UPDATES_CTES} SELECT update_id FROM latest
        WHERE tenure IS DISTINCT FROM 9999 AND age > 0 AND age <= 30 AND {N_INVESTMENTS} <= 0"""
    update_ids = [
        update_id for (update_id,) in to_tuples(run_sql(prospects_sql, folder))
    ]
    prospects_df = nan_to_null(read_updates(spark, folder)).where(
        F.col("update_id").isin(update_ids)
    )
    model = investors.train(
        investors.split_cohort(read_sheet(spark, folder)), "logistic"
    )
    scored_rows = investors.with_probability(prospects_df.distinct(), model).collect()
    scored_rows.sort(key=lambda row: (-row.probability, row.customer_id))
    expected = [
        (r.customer_id, r.update_id, r.probability, rank)
        for rank, r in enumerate(scored_rows, 1)
    ]
    assert expected
    assert_rows_equal(queries.young_investor_leads(spark, folder), expected)


def test_odds_ratios_match_newtons_method(spark, folder):
    young_pdf = read_view(folder, "young")
    features = young_pdf[list(investors.ODDS_RATIO_FEATURES)].astype(float)
    features = features.fillna(features.median())
    design_matrix = ((features - features.mean()) / features.std(ddof=0)).assign(
        intercept=1.0
    )
    x = design_matrix.to_numpy()
    penalty = np.diag([1.0] * 7 + [0.0])
    weights = np.zeros(8)
    for _ in range(30):
        probability = 1 / (1 + np.exp(-x @ weights))
        gradient = (
            x.T @ (probability - young_pdf.has_investment.to_numpy())
            + penalty @ weights
        )
        weights -= np.linalg.solve(
            x.T * (probability * (1 - probability)) @ x + penalty, gradient
        )
    actual = dict(queries.young_investor_odds_ratios(spark, folder).collect())
    assert actual == pytest.approx(
        dict(zip(design_matrix.columns, np.exp(weights))), rel=1e-7
    )


def test_odds_ratios_are_invariant_to_feature_scale(cohort):
    max_abs_wealth = cohort.agg(F.max(F.abs("wealth"))).first()[0]
    rescaled = {
        "wealth": F.col("wealth") / max_abs_wealth * 1.7e308,
        "income": F.col("income") * 1e-300,
    }
    actual = dict(investors.compute_odds_ratios(cohort.withColumns(rescaled)).collect())
    assert actual == pytest.approx(
        dict(investors.compute_odds_ratios(cohort).collect()), rel=1e-6
    )


def test_income_model_beats_median_baseline(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "tierwise")
    pdf = (
        queries.income_model_imputation(spark, data_dir)
        .toPandas()
        .set_index("sheet_row")
    )
    assert pdf.income.sort_index().equals(
        read_view(data_dir, "kept").income.sort_index()
    )
    assert ((pdf.split == "fill") == pdf.income.isna()).all()
    assert np.isfinite(pdf.predicted).all() and (pdf.predicted >= 0).all()
    assert (pdf.income_filled == pdf.income.fillna(pdf.predicted)).all()
    assert_split_by_customer(pdf[pdf.split != "fill"])
    test_pdf = pdf[pdf.split == "test"]
    median = pdf.income[pdf.split == "train"].median()
    assert (test_pdf.income - test_pdf.predicted).abs().mean() < (
        test_pdf.income - median
    ).abs().mean()
    assert "by the median" in caplog.text


def test_income_model_beats_median_baseline_when_most_incomes_are_zero(spark, data_dir):
    zero_inflated = F.expr("if(income >= 0 AND score_engagement < 0.45, 0, income)")
    imputed_df = income.impute_income(
        read_sheet(spark, data_dir).withColumn("income", zero_inflated)
    )
    assert imputed_df.where("split = 'train'").agg(F.median("income")).first()[0] == 0
    mae = income.compute_test_mae(imputed_df)
    assert mae.model < 0.5 * mae.median


def test_cumulative_gains_match_reference(cohort, trained):
    expected = []
    for kind, model in trained.items():
        test_pdf = (
            investors.score_cohort(cohort, model).where("split = 'test'").toPandas()
        )
        test_pdf = test_pdf.sort_values(
            ["probability", "sheet_row"], ascending=[False, True]
        )
        deciles = np.maximum(
            1, -(-10 * np.arange(len(test_pdf)) // (len(test_pdf) - 1))
        )
        for decile in range(1, 11):
            decile_pdf, cumulative_pdf = (
                test_pdf[deciles == decile],
                test_pdf[deciles <= decile],
            )
            gain, cumulative_gain = (
                pdf.has_investment.sum() / test_pdf.has_investment.sum()
                for pdf in (decile_pdf, cumulative_pdf)
            )
            counts = len(decile_pdf), int(decile_pdf.has_investment.sum())
            lift = cumulative_gain * len(test_pdf) / len(cumulative_pdf)
            expected.append(
                (
                    kind,
                    decile,
                    *counts,
                    decile_pdf.probability.min(),
                    gain,
                    cumulative_gain,
                    lift,
                )
            )
    assert_rows_equal(investors.compute_cumulative_gains(cohort, trained), expected)


def test_score_clusters_are_compact_and_deterministic(spark, folder):
    assignments_df, profile_df = clusters.cluster_by_scores(read_sheet(spark, folder))
    segments_pdf = assignments_df.drop("customer_id").toPandas().set_index("sheet_row")
    pdf = read_view(folder, "kept").join(segments_pdf)
    assert assignments_df.count() == len(pdf)
    assert pdf.segment.isna().equals(pdf[list(SCORES)].isna().any(axis=1))

    pdf = pdf.dropna(subset="segment").sort_values(["score_engagement", "sheet_row"])
    points = pdf[list(SCORES)]
    centroids = points.groupby(pdf.segment.astype(int)).mean()
    sizes = pdf.segment.value_counts()
    assert_rows_equal(
        profile_df, [(n, int(sizes[n]), *centroids.loc[n]) for n in range(1, 7)]
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        distances[range(len(pdf)), pdf.segment.astype(int) - 1], pdf.distance
    )
    assert (distances.argmin(axis=1) + 1 == pdf.segment).mean() >= 0.95
    baseline_clusters = np.array_split(points.to_numpy(), 6)
    assert (pdf.distance**2).sum() <= sum(
        ((c - c.mean(axis=0)) ** 2).sum() for c in baseline_clusters
    )
    assert_table_equal(
        clusters.cluster_by_scores(read_sheet(spark, folder).repartition(3))[0],
        assignments_df,
    )


def test_no_cluster_is_empty_with_few_distinct_points(spark):
    score_counts = {0.0: 3000, 1.0: 500, 0.1: 60, 0.01: 8, 0.001: 2, 0.0001: 1}
    rows = [
        dict.fromkeys(SCORES, score)
        for score, count in score_counts.items()
        for _ in range(count)
    ]
    _, profile_df = clusters.cluster_by_scores(make_sheet(spark, rows))
    assert_rows_equal(profile_df.select("row_count"), zip(score_counts.values()))


def test_natural_wealth_tiers_match_reference_kmeans(spark, folder):
    wealth = read_view(folder, "kept").query("wealth > 0").wealth.to_numpy()
    log_wealth = np.log10(wealth)
    centroids = np.percentile(log_wealth, [10, 30, 50, 70, 90])
    for _ in range(20):
        assignments = np.abs(np.subtract.outer(log_wealth, centroids)).argmin(axis=1)
        cluster_masks = {
            int(index): assignments == index for index in np.unique(assignments)
        }
        for index, mask in cluster_masks.items():
            centroids[index] = log_wealth[mask].mean()
    expected = [
        (
            index + 1,
            centroids[index],
            int(mask.sum()),
            wealth[mask].min(),
            wealth[mask].max(),
        )
        for index, mask in cluster_masks.items()
    ]
    assert_rows_equal(queries.natural_wealth_tiers(spark, folder), expected)


@pytest.mark.parametrize("name", get_module_queries(queries))
def test_models_handle_empty_and_degenerate_inputs(spark, empty_dir, tmp_path, name):
    constant_rows = [
        {"customer_id": key, "age": 20.0, **dict.fromkeys(SCORES, 0.5)}
        for key in range(12)
    ]
    mixed_rows = [
        {**row, "inv_fund": key % 2, "income": 5.0 + key}
        for key, row in enumerate(constant_rows)
    ]
    input_dirs = (
        empty_dir,
        write_inputs(tmp_path / "alike", constant_rows, constant_rows),
        write_inputs(tmp_path / "mixed", mixed_rows, constant_rows),
    )
    query = get_module_queries(queries)[name]
    results = run_concurrently(
        spark,
        *(lambda d=input_dir: query(spark, d).toPandas() for input_dir in input_dirs),
    )
    assert len(results[0]) == {"report": 6, "gains": 30}.get(name.rpartition("_")[2], 0)
    for result in results[1:]:
        assert "sheet_row" not in result or len(result) == 12
        assert (
            result.filter(["probability", "predicted", "odds_ratio"])
            .notna()
            .all(axis=None)
        )
