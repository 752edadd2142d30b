"""Test wavelet transforms and PCA against reference implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewright.frames import create_small_df
from tablewright.operators import wavelet
from tablewright.operators.pca import PrincipalComponents
from tablewright.plans import air, brokers
from tablewright.plans.footfall.reduction import pca_variance
from tablewright.scratch import materialize
from tablewright.sources.datasets import (
    FOOTFALL_COUNT_COLUMNS,
    POLLUTANT_COLUMNS,
    RATIO_COLUMNS,
)
from tests import brute_force
from tests.support import assert_rows, read_complete_rows, rows_of

SIGNALS_DDL = "`길이` long, pos long, value double, length long"


def test_haar_matches_hand_computed_values(spark):
    signal_df = create_small_df(
        spark, [(5, pos, pos + 1, 5) for pos in range(5)], SIGNALS_DDL
    )
    expected = [("approximation", 2, 0, 5.0), ("approximation", 2, 1, 4.5)]
    expected += [("detail", 2, 0, -2.0), ("detail", 2, 1, 1.5)]
    expected += [
        ("detail", 1, index, value / 2**0.5) for index, value in enumerate([-1, -1, 4])
    ]
    assert_rows(wavelet.haar_decompose(signal_df, levels=2), expected)


@pytest.mark.parametrize("levels", [1, 6, 12])
def test_haar_applies_periodic_padding_for_any_signal_length(spark, levels):
    rng = np.random.default_rng(0)
    signals = {
        length: rng.normal(size=length)
        for length in [*range(1, 70), 255, 257, 1000, 4096, 4097, 6145]
    }
    rows = [
        (length, pos, value, length)
        for length, signal in signals.items()
        for pos, value in enumerate(signal)
    ]
    coefficients_df = wavelet.haar_decompose(
        create_small_df(spark, rows, SIGNALS_DDL).repartition(4),
        by=["길이"],
        levels=levels,
    )
    assert_rows(
        coefficients_df,
        [
            (n, *row)
            for n, signal in signals.items()
            for row in brute_force.haar_transform(signal, levels)
        ],
    )


def test_haar_preserves_energy_of_unpadded_signal(spark):
    signals_df = wavelet.build_column_signals(
        spark.range(8192).selectExpr("id", "id % 7 AS x"), ["x"], "id"
    )
    energies = rows_of(
        wavelet.level_energy(
            wavelet.haar_decompose(signals_df, by=["column_no"]), ["column_no"]
        )
    )
    assert sum(row[-2] for row in energies) == pytest.approx(
        sum((pos % 7) ** 2 for pos in range(8192))
    )


@pytest.mark.parametrize("levels", [1, 5, 24, 66])
def test_haar_round_trip_reconstructs_signals(spark, levels):
    rows = [
        (n, pos, float(pos**2 % 11), n)
        for n in (1, 2, 3, 5, 31, 32, 33, 100)
        for pos in range(n)
    ]
    signals_df = create_small_df(spark, rows, SIGNALS_DDL)
    group_cols = ["길이"]
    coefficients_df = materialize(
        wavelet.haar_decompose(signals_df, by=group_cols, levels=levels)
    )
    signals = {n: [row[2] for row in rows if row[0] == n] for n, *_ in rows}
    assert_rows(
        coefficients_df,
        [
            (n, *row)
            for n, signal in signals.items()
            for row in brute_force.haar_transform(signal, levels)
        ],
    )
    reconstructed_df = wavelet.haar_reconstruct(
        coefficients_df, col("길이"), by=group_cols, levels=levels
    )
    assert_rows(reconstructed_df, [row[:3] for row in rows])


def reduced(signal, threshold, levels):
    """Zero details with magnitude <= ``threshold``; return the reconstructed signal and retained coefficient count."""
    if not levels:
        return signal, len(signal)
    even, odd = np.resize(signal, len(signal) + len(signal) % 2).reshape(
        -1, 2
    ).T / np.sqrt(2)
    details = np.where(abs(even - odd) > threshold, even - odd, 0)
    approximations, n_retained = reduced(even + odd, threshold, levels - 1)
    pairs = np.column_stack(
        [approximations + details, approximations - details]
    ) / np.sqrt(2)
    return pairs.ravel()[: len(signal)], n_retained + int(np.count_nonzero(details))


def test_readings_are_reconstructed_from_thresholded_coefficients(spark, data_dir):
    expected = []
    for name in POLLUTANT_COLUMNS:
        readings = read_complete_rows(data_dir, "air_readings", [name])[name]
        reconstructed, n_retained = reduced(
            readings.to_numpy(float), readings.std(ddof=0) + 1e-9, 12
        )
        expected += [
            (name, *row, n_retained)
            for row in zip(readings.index, readings, reconstructed.tolist())
        ]
    assert_rows(air.air_wavelet_reduction_job(spark, data_dir), expected)


def test_pca_matches_hand_computed_values(spark):
    df = create_small_df(
        spark,
        zip(range(1, 6), [2, 4, 5, 4, 5], [0.1] * 5),
        "`가` long, `나.1` long, flat double",
    )
    components = PrincipalComponents.fit(df, df.columns)
    assert components.variance_ratios == pytest.approx(
        [0.887298, 0.112702, 0], abs=1e-6
    )
    assert components.weights[:2] == pytest.approx(
        np.array([[1, 1, 0], [1, -1, 0]]) / 2**0.5
    )
    scores = [score for (score,) in rows_of(components.project(df).select("PC1"))]
    assert scores == pytest.approx([-2.290994, -0.5, 0.645497, 0.5, 1.645497], abs=1e-6)


def test_pca_on_financial_ratios_matches_reference(spark, data_dir):
    statements = read_complete_rows(data_dir, "broker_ratios", RATIO_COLUMNS)
    variance_ratios, weights, scores = brute_force.principal_components(
        statements[list(RATIO_COLUMNS)].to_numpy()
    )
    expected = [
        (row_id, f"PC{i + 1}", score, variance_ratios[i].item())
        for row_id, row in zip(statements.index, scores.tolist())
        for i, score in enumerate(row)
    ]
    assert_rows(brokers.broker_pca_job(spark, data_dir), expected, 1e-8)
    expected_wide = [
        (row_id, *row) for row_id, row in zip(statements.index, scores.tolist())
    ]
    assert_rows(brokers.pca_scores(spark, data_dir), expected_wide, 1e-8)
    loadings = [
        (f"PC{pc_no}", *entry)
        for pc_no, row in enumerate(weights.tolist(), 1)
        for entry in zip(RATIO_COLUMNS, row)
    ]
    assert_rows(brokers.pca_loadings(spark, data_dir), loadings, 1e-8)

    bin_indices = [
        np.minimum((axis - axis.min()) / np.ptp(axis) * 20, 19).astype(int).tolist()
        for axis in scores.T[:3]
    ]
    cell_counts = Counter((*cell, 0, 0)[:3] for cell in zip(*bin_indices))
    assert_rows(
        brokers.pca_scatter_density(spark, data_dir),
        [(*cell, n_rows) for cell, n_rows in cell_counts.items()],
    )


def test_footfall_explained_variance_matches_reference(spark, data_dir):
    counts = read_complete_rows(data_dir, "footfall", FOOTFALL_COUNT_COLUMNS)[
        list(FOOTFALL_COUNT_COLUMNS)
    ].to_numpy(float)
    variance_ratios, weights, _ = brute_force.principal_components(counts)
    variance_stats = enumerate(
        zip(variance_ratios.tolist(), variance_ratios.cumsum().tolist()), start=1
    )
    assert_rows(
        pca_variance(spark, data_dir),
        [
            (f"PC{pc_no}", *ratios, pc_no <= len(weights))
            for pc_no, ratios in variance_stats
        ],
    )
