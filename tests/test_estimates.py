"""Tests for sketches and fitted models, using brute-force references and held-out data."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from statmart.analysis.sketches import (
    QUANTILES,
    approx_activity_reach,
    approx_block_quantiles,
)
from statmart.estimation import deprivation, employment, forecast, typology
from statmart.estimation.residents import employment_raking
from statmart.operators.raking import rake
from statmart.specifications import Specifications
from tests.frames import row_multiset, create_df
from tests.oracle import connect
from tests.samples import ALIASES, population_row, economic_row, line, raw_table


def run_reference_sql(source, name):
    with connect(source) as connection:
        return connection.sql(Specifications().statement(name)).df()


def reference_rake(cells, iterations):
    """Run iterative proportional fitting in Python; `cells` are (block, row, column, seed, row target, column target)."""
    values = {tuple(row[:3]): row[3] for row in cells}
    for _ in range(iterations):
        for key_index, target_index in ((2, 5), (1, 4)):
            marginals = defaultdict(float)
            for key, value in values.items():
                marginals[key[0], key[key_index]] += value
            values = {
                row[:3]: values[row[:3]]
                * row[target_index]
                / marginals[row[0], row[key_index]]
                for row in cells
            }
    return values


def test_block_quantiles_meet_rank_error_bound_for_groups_exceeding_sketch_size(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    populations = rng.geometric(0.02, 24_000).astype(float)
    ratios = rng.lognormal(size=24_000)
    blocks = [
        population_row("14", "001", "0001", "0010", "001", pobtot=p, rel_h_m=r)
        for p, r in zip(populations, ratios)
    ]
    blocks += [{"pobtot": value} for value in (1.0, 2.0, 50.0)] + [
        population_row("14", pobtot=1e9),
        {"anio": 2010},
    ]
    (tmp_path / "cp_datos.parquet").mkdir()
    for part in range(4):
        pq.write_table(
            raw_table("cp_datos", blocks[part::4]),
            tmp_path / "cp_datos.parquet" / f"{part}.parquet",
        )

    groups = {
        (2020, "14", "pobtot"): populations,
        (2020, "14", "rel_h_m"): ratios,
        (None, None, "pobtot"): np.r_[1, 2, 50],
    }
    actual = {
        tuple(row[:3]): row
        for row in approx_block_quantiles(spark, str(tmp_path)).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key].value_count == len(values)
        for name, probability in QUANTILES.items():
            estimate = actual[key][name]
            assert estimate in values
            assert (
                np.mean(values < estimate) <= probability + 0.01
                and np.mean(values <= estimate) >= probability - 0.01
            )


@pytest.mark.parametrize("sweeps", [3, 7])
def test_raking_matches_reference_implementation(spark, sweeps):
    cells = [
        (
            block,
            f"r{row}",
            f"c{column}",
            1.0 + (row * 7 + column * 3) % 11,
            10.0 + row,
            500.0 * (column + 1),
        )
        for block, row_count in [("large", 30), ("single", 1)]
        for row in range(row_count)
        for column in range(4)
        if (row + column) % 5
    ]
    schema = "b string, r string, c string, seed double, row_target double, column_target double"
    raked_df = rake(create_df(spark, schema, cells), "b", "r", "c", sweeps)
    actual = {tuple(row[:3]): row.estimate for row in raked_df.collect()}
    assert actual == pytest.approx(reference_rake(cells, sweeps), rel=1e-10)


def test_clustering_has_low_inertia_and_persists_centroids(spark, sample):
    cluster_ids = (
        typology.municipality_clusters(spark, sample)
        .toPandas()
        .set_index("id_fuente")
        .cluster_id
    )
    rows = run_reference_sql(sample, "int_cp__datos_municipio").query(
        "anio == 2020 and pobtot > 0 and tvivparhab > 0"
    )
    rows = rows.set_index("id_fuente")
    features = rows[["pob0_14", "pob65_mas", "pocupada", "psinder"]].div(
        rows.pobtot, axis=0
    )
    service_rates = rows[["vph_inter", "vph_drenaj"]].div(rows.tvivparhab, axis=0)
    features = features.join(service_rates).join(rows.graproes).dropna()
    assert sorted(cluster_ids.index) == sorted(features.index) and set(
        cluster_ids
    ) == set(range(5))

    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(cluster_ids).mean().to_numpy()
    squared_distances = ((standardized.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assigned_distances = squared_distances[
        np.arange(len(standardized)), cluster_ids[standardized.index]
    ]
    assert assigned_distances.sum() <= 0.5 * (standardized**2).to_numpy().sum()
    assert np.mean(assigned_distances <= squared_distances.min(axis=1)) >= 0.95
    np.testing.assert_allclose(
        [row[1:] for row in sorted(spark.table(typology.CENTROIDS_TABLE).collect())],
        centroids,
        atol=1e-2,
    )
    np.testing.assert_allclose(
        [row.mean for row in spark.table(typology.SCALING_TABLE).collect()],
        features.mean(),
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_clustering_handles_too_few_and_identical_municipalities(
    spark, make_source, copies
):
    measures = "pobtot tvivparhab pob0_14 pob65_mas pocupada psinder vph_inter vph_drenaj graproes".split()
    complete_row = population_row("14", "001", **dict.fromkeys(measures, 0.1))
    source = make_source(
        cp_datos=[complete_row] * copies
        + [{**complete_row, "pobtot": 0.0}, {**complete_row, "psinder": None}]
    )
    assert [
        row.cluster_id
        for row in typology.municipality_clusters(spark, source).collect()
    ] == [0] * copies


def test_employment_estimates_beat_median_baseline_on_holdout_census(spark, sample):
    predictions = employment.estimate_withheld_employment(spark, sample).toPandas()
    cells = run_reference_sql(sample, "stg_ce__datos").query("ue > 0")
    assert sorted(predictions.id_fuente) == sorted(
        cells.query("anio == 2024").id_fuente
    )
    assert np.isfinite(predictions.estimate).all() and (predictions.estimate >= 0).all()

    log_actual = np.log1p(predictions.h001a)
    error = (np.log1p(predictions.estimate) - log_actual).abs().mean()
    baseline_error = (
        (np.log1p(cells.query("anio < 2024").h001a.median()) - log_actual).abs().mean()
    )
    assert error <= 0.5 * baseline_error
    metrics = spark.table(employment.ACCURACY_TABLE).first()
    assert (metrics.error, metrics.baseline_error) == pytest.approx(
        (error, baseline_error), rel=0.01
    )


def test_employment_estimates_avoid_label_leakage_and_handle_unseen_codes(
    spark, make_source
):
    def get_estimates(label):
        history_rows = [
            economic_row(year=year, ue=10.0, h001a=headcount)
            for year, headcount in [(2019, 49.0), (2019, -5.0), (None, label)]
        ]
        holdout_rows = [
            economic_row(ue=2.0, h001a=label),
            economic_row(None, None, None, None, ue=4.0),
            economic_row(ue=1e-9),
            economic_row(ue=0.0),
        ]
        predictions_df = employment.estimate_withheld_employment(
            spark, make_source(ce_datos=history_rows + holdout_rows)
        )
        return [row.estimate for row in predictions_df.orderBy("id_fuente").collect()]

    assert (
        get_estimates(3.0) == get_estimates(9000.0) == pytest.approx([9.0, 19.0, 0.0])
    )


def test_forecasts_beat_seasonal_naive_baseline(spark, sample):
    predictions = forecast.forecast_monthly_allocations(spark, sample).toPandas()
    monthly_amounts = (
        run_reference_sql(sample, "upsert_allocations")
        .query("anio == 2024")
        .loc[:, "enero":"diciembre"]
    )
    assert (len(predictions), predictions.previous.sum()) == (
        monthly_amounts.count().sum(),
        pytest.approx(monthly_amounts.sum().sum()),
    )
    assert np.isfinite(predictions.forecast).all()

    error, baseline_error = (
        (predictions[column] - predictions.actual).abs().sum()
        for column in ("forecast", "previous")
    )
    assert error < baseline_error
    metrics = spark.table(forecast.ACCURACY).first()
    assert (metrics.error, metrics.baseline_error) == pytest.approx(
        (error, baseline_error)
    )


def test_forecasts_ignore_future_data_and_handle_new_funds(spark, make_source):
    def get_forecasts(future_amount):
        history_rows = [
            line(year=year, enero=100 * 1.1 ** (year - 2020))
            for year in range(2020, 2025)
        ]
        extra_rows = [
            line(enero=future_amount),
            line(year=2024, fondo=None, marzo=10.0),
            line(year=2026, fondo=None, marzo=future_amount),
        ]
        source = make_source(
            alias_entidades=ALIASES, dof_asignaciones=history_rows + extra_rows
        )
        return (
            forecast.forecast_monthly_allocations(spark, source)
            .orderBy("mes_numero")
            .collect()
        )

    (known_fund, new_fund), perturbed_rows = get_forecasts(1.0), get_forecasts(9e9)
    assert [known_fund.forecast, new_fund.forecast] == [
        row.forecast for row in perturbed_rows
    ]
    assert row_multiset(
        [(known_fund.fondo, known_fund.actual), (new_fund.fondo, new_fund.actual)]
    ) == row_multiset([("Fondo Uno", 1.0), (None, None)])
    assert (
        1
        < new_fund.forecast / new_fund.previous
        < known_fund.forecast / known_fund.previous
        < 1.1
    )


def test_deprivation_index_is_first_principal_component_graded_by_quintile(
    spark, sample
):
    rows = run_reference_sql(sample, "stg_cp__datos").query(
        "anio == 2020 and nivel_geografico == 'manzana'"
    )
    rows = rows.query("pobtot > 0 and p_15ymas > 0 and tvivparhab > 0").set_index(
        "id_fuente"
    )
    features = pd.DataFrame(
        {
            name: rows.eval(expression)
            for name, expression in deprivation.FEATURES.items()
        }
    ).dropna()
    standardized = (features - features.mean()) / features.std(ddof=0)
    weights = np.linalg.svd(standardized, full_matrices=False)[2][0]
    weights *= np.sign(weights.sum())

    actual = (
        deprivation.block_deprivation_index(spark, sample)
        .toPandas()
        .set_index("id_fuente")
    )
    assert sorted(actual.index) == sorted(rows.index)
    assert actual.drop(standardized.index)[["score", "grade"]].isna().all(axis=None)
    scored = actual.loc[standardized.index]
    np.testing.assert_allclose(scored.score, standardized @ weights, atol=1e-9)
    assert (
        scored.grade == 1 + 5 * (scored.score.rank(method="min") - 1) // len(scored)
    ).all()
    np.testing.assert_allclose(
        [row.weight for row in spark.table(deprivation.WEIGHTS_TABLE).collect()],
        weights,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("complete_blocks", "expected"), [(0, []), (3, [(0.0, 1)] * 3)]
)
def test_deprivation_index_handles_no_complete_blocks_or_zero_variance(
    spark, make_source, complete_blocks, expected
):
    measures = {
        name: 3.0
        for expression in deprivation.FEATURES.values()
        for name in expression.split(" / ")
    }
    block = population_row("14", "001", "0001", "0010", "001", **measures)
    source = make_source(
        cp_datos=[block] * complete_blocks + [{**block, "psinder": None}]
    )
    result_df = deprivation.block_deprivation_index(spark, source).select(
        "score", "grade"
    )
    assert row_multiset(result_df) == row_multiset([*expected, (None, None)])
