"""Tests that approximate and sampled results stay within their documented error bounds."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_table_equal
from tests.samples import make_sheet
from tierwise.operators.charts import stratified_sample
from tierwise.plans.cleaning import FILLED_COLUMNS
from tierwise.plans.products import estimate_reach_by_desk
from tierwise.queries import cleaning, products, profiles, segments, tiers
from tierwise.schema import FLAGS


@pytest.fixture(params=["data_dir", "awkward_dir", "blank_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sheet(folder):
    return (
        pd.read_parquet(f"{folder}/portfolio_rows.parquet")
        .set_index("sheet_row")
        .sort_index()
    )


@pytest.fixture
def kept(sheet):
    return sheet[sheet.tenure != 9999]


def assert_near_quantile(estimate, values, probability):
    values = values.dropna()
    if values.empty:
        assert pd.isna(estimate)
    else:
        assert (values < estimate).mean() <= probability + 0.001
        assert (values <= estimate).mean() >= probability - 0.001


def test_approx_quartiles_are_within_error_bounds(spark, folder, sheet):
    report = profiles.approx_quartiles(spark, folder).collect()
    assert len(report) == 24
    for column, count, min_value, *quartiles, max_value in report:
        values = sheet[column].dropna()
        assert count == len(values)
        assert (min_value, max_value) == (
            (values.min(), values.max()) if count else (None, None)
        )
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_quantile(estimate, values, probability)


def test_approx_median_imputation_fills_only_missing_values(
    spark, folder, sheet, kept, caplog
):
    caplog.set_level(logging.INFO, "tierwise")
    imputed_pdf = (
        cleaning.approx_median_imputation(spark, folder)
        .toPandas()
        .astype({"age": float})
    )
    imputed_pdf = imputed_pdf.set_index("sheet_row").sort_index()
    input_pdf = kept[list(FILLED_COLUMNS)].replace({"age": {0: np.nan}})
    assert imputed_pdf.n_missing.to_dict() == input_pdf.isna().sum(axis=1).to_dict()
    for column in FILLED_COLUMNS:
        not_null = input_pdf[column].notna()
        assert list(imputed_pdf[column][not_null]) == list(input_pdf[column][not_null])
        fill_values = imputed_pdf[column][~not_null].unique()
        assert len(fill_values) <= 1
        for fill_value in fill_values:
            population_pdf = input_pdf if column in ("age", "income") else sheet
            assert_near_quantile(fill_value, population_pdf[column], 0.5)
        assert f"{column} is filled with" in caplog.text


def test_approx_tiers_respect_quantile_boundaries(spark, folder, kept):
    tiered_pdf = tiers.approx_wealth_tiers(spark, folder).toPandas()
    assert sorted(tiered_pdf.sheet_row) == list(kept.index)
    assert tiered_pdf.tier.isna().equals(tiered_pdf.wealth.isna())
    lower_bound = -np.inf
    for tier, group_pdf in tiered_pdf.groupby("tier"):
        (upper_bound,) = group_pdf.upper_cut.unique()
        assert (group_pdf.wealth > lower_bound).all()
        if tier < 5:
            assert (group_pdf.wealth <= upper_bound).all()
            assert_near_quantile(upper_bound, kept.wealth, tier / 5)
        else:
            assert pd.isna(upper_bound)
        lower_bound = upper_bound


def test_approx_reach_is_within_error_bounds(spark, folder, kept):
    keyed_pdf = kept.dropna(subset=["customer_id", "portfolio_code"])
    holdings_pdf = keyed_pdf.melt(
        ["portfolio_code", "customer_id"], FLAGS, "product"
    ).query("value == 1")
    exact_counts = holdings_pdf.groupby(["portfolio_code", "product"]).customer_id.agg(
        ["size", "nunique"]
    )
    estimates = {
        row[:2]: row[2:]
        for row in products.approx_product_reach(spark, folder).collect()
    }
    assert set(estimates) == set(exact_counts.index)
    for key, row_count, distinct_holders in exact_counts.itertuples():
        assert estimates[key][0] == row_count
        assert abs(estimates[key][1] - distinct_holders) <= max(
            2, 0.05 * distinct_holders
        )


def test_approx_reach_is_within_error_bounds_for_large_desk(spark):
    base_df = make_sheet(spark, [{"portfolio_code": "R00", "inv_fund": 1}] * 2)
    exploded_df = base_df.withColumn(
        "customer_id", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    (row,) = estimate_reach_by_desk(exploded_df).collect()
    assert row.holder_rows == 200_000
    assert row.holders == pytest.approx(100_000, rel=0.04)


def test_scatter_sample_is_representative_of_each_age_band(spark, folder, kept):
    reported_age = kept.age.replace(0, np.nan)
    age = (
        reported_age.fillna(reported_age.median())
        if reported_age.notna().any()
        else reported_age
    )
    labels = ["Young", "Adult", "Senior", "Retired"]
    bands = pd.cut(age, [0, 30, 45, 65, 120], labels=labels, include_lowest=True)
    eligible_pdf = kept.assign(band=bands).query("wealth > 0").reset_index()
    sample_pdf = segments.age_wealth_scatter_sample(spark, folder).toPandas()
    assert set(sample_pdf.age_band) == set(eligible_pdf.band.dropna())
    for label, band_sample in sample_pdf.sort_values("sheet_row").groupby("age_band"):
        band_population = eligible_pdf[eligible_pdf.band == label]
        assert list(band_sample.draw) == list(
            range(1, min(len(band_population), 1000) + 1)
        )
        assert (
            band_sample.sheet_row.is_unique
            and band_sample.sheet_row.isin(band_population.sheet_row).all()
        )
        assert set(band_sample.weight) == {len(band_population) / len(band_sample)}
        for column in ("wealth", "sheet_row"):
            ecdfs = (
                np.searchsorted(np.sort(rows[column]), band_population[column], "right")
                / len(rows)
                for rows in (band_sample, band_population)
            )
            assert np.abs(np.subtract(*ecdfs)).max() <= 0.08


def test_sample_depends_on_seed_not_partitioning(spark):
    def draw_sample(num_partitions, seed):
        df = spark.range(0, 5000, 1, num_partitions).withColumn(
            "band", F.col("id") < 100
        )
        return stratified_sample(df, ["band"], 50, "id", seed)

    assert_table_equal(draw_sample(1, 42), draw_sample(7, 42))
    assert draw_sample(1, 42).intersect(draw_sample(1, 43)).count() < 50
