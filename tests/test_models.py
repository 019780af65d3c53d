"""Validate the statistical tests and regressions against closed-form solutions, row-level NumPy fits and MLlib."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from roadrisk import codes
from roadrisk.dataset import Dataset
from roadrisk.functions.distributions import chi_square_tail
from roadrisk.models import districts, queries, severity
from roadrisk.models.frame import model_frame
from roadrisk.operators import glm, likelihood
from roadrisk.session import settings
from roadrisk.sources.files import Folder
from roadrisk.sources.literals import create_literal_df
from roadrisk.streaming.queries import stream_fatality_scores
from tests import brute_force
from tests.made_up import record, register, write_dataset
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_source_rows,
    run_reference_sql,
)

TERMS = [
    *("const", "雨天", "週末", "年齡(每+10歲)", "男性", "速限(每+10km/h)"),
    *(
        f"時段_{period}"
        for period in sorted([codes.PREDAWN, codes.MORNING, codes.NIGHT])
    ),
    *(f"車種_{group}" for group in sorted(codes.VEHICLE_GROUPS) if group != "小客車"),
]
# Counts of (predictor, outcome) with an odds ratio of 6.
CONTINGENCY_TABLE = {(0, 0): 30, (0, 1): 10, (1, 0): 20, (1, 1): 40}


@pytest.fixture(params=["one task", "many tasks"])
def any_partitioning(spark, request):
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": str(
                request.param == "one task"
            )
        },
    ):
        yield


@pytest.fixture(scope="module")
def cases(data_dir) -> pd.DataFrame:
    """Return the design matrix with each accident's year, district and vehicle category appended."""
    design_pdf, accidents_pdf, model_pdf = (
        pd.DataFrame(run_reference_sql(data_dir, name)).set_index("accident_id")
        for name in ("design_matrix", "accidents_table", "model_frame")
    )
    return design_pdf.join(accidents_pdf[["year", "district"]]).join(
        model_pdf["vehicle_category"]
    )


def to_features_and_labels(
    design_pdf: pd.DataFrame, last: str = "group_motorcycle"
) -> tuple[np.ndarray, np.ndarray]:
    return (
        design_pdf.loc[:, "intercept":last].to_numpy(float),
        design_pdf["is_fatal"].to_numpy(),
    )


def fit(spark, cells, family=likelihood.LOGISTIC, tasks=1):
    cells_df = create_literal_df(
        spark,
        [("m", 1, *cell) for cell in cells],
        "model string, c int, x int, trials int, events int",
    )
    return glm.fit_models(cells_df.repartition(tasks), ["c", "x"], family)["m"].estimate


def test_chi_square_tests_match_reference_formula(spark, data_dir):
    tables = brute_force.group_rows(
        run_reference_sql(data_dir, "contingency_tables"), "factor"
    )
    for factor, actual in zip(
        ("is_rain", "time_period", "vehicle_group"),
        queries.chi_square_tests(spark, data_dir).collect(),
    ):
        observed = np.array(
            [[level["non_fatal"], level["fatal"]] for level in tables[factor]]
        )
        expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
        dof = len(observed) - 1
        chi2 = (
            np.maximum(abs(observed - expected) - 0.5 * (dof == 1), 0) ** 2 / expected
        ).sum()
        p = brute_force.chi_square_tail(chi2, dof)
        assert actual[1:] == (
            round(chi2, 3),
            dof,
            round(p, 5),
            round(math.sqrt(chi2 / observed.sum()), 4),
            p < 0.05,
        )


def test_chi_square_applies_yates_correction_to_2x2_and_skips_single_level_factor(
    spark, tmp_path
):
    accidents = [
        record(weather_code=6 * is_rain, deaths_24h=is_fatal)
        for is_rain, is_fatal in Counter(CONTINGENCY_TABLE).elements()
    ]
    rain_result, period_result, _ = queries.chi_square_tests(
        spark, write_dataset(tmp_path, party_rows=register(*accidents))
    ).collect()
    assert rain_result == ("雨天 × 是否死亡事故", 15.042, 1, 0.00011, 0.3878, True)
    assert period_result == ("時段 × 是否死亡事故", 0.0, 0, 1.0, None, False)


def test_chi_square_tail_is_accurate_for_extreme_statistics(spark):
    grid = [
        (statistic, dof)
        for statistic in (0, 1e-9, 0.5, 3.84, 30, 900, 1e6, 1e13)
        for dof in (1, 2, 3, 5)
    ]
    p_values_df = create_literal_df(
        spark, grid, "statistic double, dof int"
    ).withColumn("p", chi_square_tail("statistic", "dof"))
    for statistic, dof, p in p_values_df.collect():
        assert p == pytest.approx(
            brute_force.chi_square_tail(statistic, dof), rel=1e-9, abs=1e-300
        )


def test_fatality_model_matches_row_level_fit(spark, data_dir, cases, any_partitioning):
    beta, std_errors = brute_force.fit_logit(*to_features_and_labels(cases))
    actual = queries.severity_logit(spark, data_dir).toPandas()
    assert list(zip(actual["term_no"], actual["term"])) == list(enumerate(TERMS))
    np.testing.assert_allclose(
        actual[["coefficient", "std_error"]].T, [beta, std_errors], atol=1e-9
    )


def test_fatality_model_matches_mllib(spark, sample):
    design_df = queries.design_matrix(spark, sample)
    features_df = (
        VectorAssembler(inputCols=design_df.columns[3:], outputCol="features")
        .transform(design_df)
        .cache()
    )
    model = GeneralizedLinearRegression(
        family="binomial", labelCol="is_fatal", tol=1e-10
    ).fit(features_df)
    # MLlib lists the intercept's standard error last.
    expected = [
        [model.intercept, *model.coefficients],
        np.roll(model.summary.coefficientStandardErrors, 1),
    ]
    features_df.unpersist()
    np.testing.assert_allclose(
        queries.severity_logit(spark, sample).toPandas().iloc[:, 2:].T,
        expected,
        atol=1e-7,
    )


def test_odds_ratios_and_forest_plot_data_match_reference_fit(spark, data_dir, cases):
    expected = [
        (
            term,
            round(coef, 4),
            *(
                round(math.exp(coef + z * std_error), 3)
                for z in (0, -1.959963984540054, 1.959963984540054)
            ),
        )
        + (round(math.erfc(abs(coef / std_error) / math.sqrt(2)), 5),)
        for term, coef, std_error in list(
            zip(TERMS, *brute_force.fit_logit(*to_features_and_labels(cases)))
        )[1:]
    ]
    assert queries.odds_ratios(spark, data_dir).collect() == expected
    assert queries.risk_factor_table(spark, data_dir).collect() == [
        (
            row_number,
            term,
            term + " *" * (p < 0.05),
            ratio,
            ci_upper - ratio,
            ratio - ci_lower,
            p,
        )
        for row_number, (term, _, ratio, ci_lower, ci_upper, p) in enumerate(
            reversed(expected), 1
        )
    ]


def test_model_summary_uses_all_accidents_for_rate_and_complete_cases_for_fit(
    spark, data_dir, cases
):
    x, y = to_features_and_labels(cases)
    model_loglik = brute_force.log_likelihood(
        y, brute_force.predict_probabilities(x, brute_force.fit_logit(x, y)[0])
    )
    null_loglik = brute_force.log_likelihood(y, y.mean())
    outcomes = [row["is_fatal"] for row in run_reference_sql(data_dir, "model_frame")]
    expected = (
        len(outcomes),
        sum(outcomes),
        np.mean(outcomes),
        len(y),
        14,
        model_loglik,
        null_loglik,
        1 - model_loglik / null_loglik,
        True,
    )
    assert tuple(queries.model_summary(spark, data_dir).first()) == pytest.approx(
        expected, rel=1e-10
    )


def test_rare_event_model_maximises_penalised_likelihood(
    spark, data_dir, cases, any_partitioning
):
    category_dummies = pd.get_dummies(cases["vehicle_category"], prefix="車種").drop(
        columns="車種_小客車"
    )
    base_features, y = to_features_and_labels(cases, last="period_predawn")
    x = np.hstack([base_features, category_dummies])
    actual = queries.rare_event_logit(spark, data_dir).toPandas()
    beta = actual["coefficient"].to_numpy()

    def penalised_loglik(coefficients):
        penalty = np.linalg.slogdet(brute_force.information(x, coefficients))[1] / 2
        return (
            brute_force.log_likelihood(
                y, brute_force.predict_probabilities(x, coefficients)
            )
            + penalty
        )

    assert list(actual["term"]) == [*TERMS[:9], *category_dummies]
    gradient = [
        (penalised_loglik(beta + step) - penalised_loglik(beta - step)) / 2e-5
        for step in 1e-5 * np.eye(len(beta))
    ]
    np.testing.assert_allclose(gradient, 0, atol=1e-5)
    np.testing.assert_allclose(
        actual["std_error"] ** 2,
        np.diag(np.linalg.inv(brute_force.information(x, beta))),
    )
    np.testing.assert_allclose(actual["odds_ratio"], np.exp(beta))


def test_district_models_match_reference_fit_or_return_nulls(spark, data_dir, cases):
    expected = []
    for district, district_pdf in cases.groupby("district"):
        x, y = to_features_and_labels(district_pdf, last="speed_tens")
        estimate = brute_force.fit_logit(x, y) if 5 <= y.sum() <= len(y) - 5 else None
        term_estimates = (
            np.transpose(estimate).tolist() if estimate else [(None, None)] * 6
        )
        counts = {"fitted_rows": len(y), "fatal_rows": int(y.sum())}
        for term, (coefficient, std_error) in zip(
            district_pdf.columns[1:], term_estimates
        ):
            expected.append(
                {
                    "district": district,
                    "term": term,
                    **counts,
                    "coefficient": coefficient,
                    "std_error": std_error,
                }
            )
    assert_same_rows(
        collect_rows(queries.district_logits(spark, data_dir)), expected, tolerance=1e-8
    )


def test_district_fit_is_independent_of_partitioning(spark, sample):
    accidents_df = model_frame(Dataset(spark, sample).first_parties, keep=["district"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        distributed_rows = collect_rows(
            districts.district_logits(accidents_df, min_outcomes=30, cells_per_task=100)
        )
    assert any(row["coefficient"] for row in distributed_rows)
    assert_same_rows(
        distributed_rows,
        collect_rows(districts.district_logits(accidents_df, min_outcomes=30)),
        tolerance=1e-8,
    )


def test_leave_one_year_out_validation_matches_reference(spark, data_dir, cases):
    expected = []
    for year, holdout_pdf in cases.groupby("year"):
        train_pdf = cases[cases["year"].notna() & (cases["year"] != year)]
        x, y = to_features_and_labels(holdout_pdf)
        p = brute_force.predict_probabilities(
            x, brute_force.fit_logit(*to_features_and_labels(train_pdf))[0]
        )
        pair_signs = np.sign(np.subtract.outer(p[y == 1], p[y == 0]))
        auc = (pair_signs.mean() + 1) / 2 if pair_signs.size else None
        expected.append(
            (
                year,
                len(train_pdf),
                len(y),
                y.sum(),
                p.sum(),
                -brute_force.log_likelihood(y, p) / len(y),
                auc,
            )
        )
    actual = sorted(
        map(tuple, queries.fatality_model_validation(spark, data_dir).collect())
    )
    assert actual == [pytest.approx(row, rel=1e-8) for row in expected]


def test_rain_model_solves_poisson_score_equations(spark, data_dir):
    rows_by_date = brute_force.group_rows(
        (row for row in run_reference_sql(data_dir, "accidents_table") if row["date"]),
        "date",
    )
    x = np.array(
        [
            [1, np.mean([row["is_rain"] for row in rows]) >= 0.5, day.weekday() >= 5]
            for day, rows in rows_by_date.items()
        ]
    )
    actual = queries.rain_frequency_model(spark, data_dir).toPandas()
    means = np.prod(actual["rate_ratio"].to_numpy() ** x, axis=1)
    assert list(zip(actual["term"], actual["days"])) == [
        (term, len(rows_by_date)) for term in ("const", "rainy", "weekend")
    ]
    np.testing.assert_allclose(
        means @ x, [len(rows) for rows in rows_by_date.values()] @ x
    )
    np.testing.assert_allclose(
        actual["std_error"] ** 2, np.diag(np.linalg.inv((x.T * means) @ x))
    )


def test_streaming_scores_use_model_trained_on_register(
    spark, data_dir, cases, tmp_path
):
    feed = {
        row["feed_pos"]: {**row, "row_pos": row["feed_pos"]}
        for row in read_source_rows(data_dir, "party_feed")
    }
    accidents = [row for _, row in sorted(feed.items()) if row["party_seq"] == 1]
    design_pdf = pd.DataFrame(
        run_reference_sql(
            write_dataset(tmp_path, party_rows=accidents), "design_matrix"
        )
    )
    scores = brute_force.predict_probabilities(
        to_features_and_labels(design_pdf)[0],
        brute_force.fit_logit(*to_features_and_labels(cases))[0],
    ).tolist()
    scored_rows = zip(
        (accidents[accident_id - 1] for accident_id in design_pdf["accident_id"]),
        scores,
    )
    expected = [
        {"feed_pos": row["feed_pos"], "district": row["district"], "risk_score": score}
        for row, score in scored_rows
    ]
    assert_same_rows(
        collect_rows(stream_fatality_scores(spark, data_dir)), expected, tolerance=1e-9
    )


@pytest.mark.parametrize("tasks", [1, 2])
def test_single_binary_predictor_matches_closed_form(spark, tasks):
    logit_fit = fit(spark, [(0, 40, 10), (1, 60, 40)], tasks=tasks)
    assert logit_fit.coefficients == pytest.approx([math.log(1 / 3), math.log(6)])
    assert logit_fit.std_errors[1] == pytest.approx(
        math.sqrt(sum(1 / count for count in CONTINGENCY_TABLE.values()))
    )
    # Firth's correction adds 0.5 to each cell count.
    firth_fit = fit(spark, [(0, 40, 10), (1, 1, 0)], likelihood.FIRTH_LOGISTIC, tasks)
    assert np.cumsum(firth_fit.coefficients) == pytest.approx(
        [math.log(10.5 / 30.5), math.log(0.5 / 1.5)]
    )
    poisson_fit = fit(
        spark, [(0, 2, 2_000_000_000), (1, 4, 6)], likelihood.POISSON, tasks
    )
    assert np.cumsum(poisson_fit.coefficients) == pytest.approx(
        [math.log(1e9), math.log(1.5)]
    )


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param([(0, 40, 10), (1, 60, 0)], id="a level without events"),
        pytest.param([(0, 40, 0), (1, 60, 40)], id="a baseline without events"),
        pytest.param([(1, 5, 0), (2, 5, 0), (3, 5, 5)], id="complete separation"),
        pytest.param([(1, 5, 0), (2, 5, 2), (3, 5, 5)], id="separation with a tie"),
        pytest.param([(0, 40, 0), (1, 60, 0)], id="no events"),
        pytest.param([(3, 40, 10)], id="a constant predictor"),
        pytest.param([(0, 40, 10)], id="a predictor of zeros"),
    ],
)
def test_fit_returns_none_without_unique_finite_mle(spark, cells):
    assert fit(spark, cells) is None


def test_detects_separation_across_partitions(spark):
    assert fit(spark, [(0, 40, 10), (1, 60, 0)], tasks=2) is None


def test_non_converged_model_lists_observed_levels(spark, tmp_path, caplog):
    data_dir = write_dataset(
        tmp_path,
        party_rows=register(
            record(), record(hour=3, deaths_24h=1), record(vehicle_code="C03")
        ),
    )
    model = queries.fatality_model(spark, data_dir)
    assert not model.converged and "did not converge" in caplog.text
    terms = [*TERMS[1:6], f"時段_{codes.PREDAWN}", "車種_機車"]
    assert severity.odds_ratios(spark, model).collect() == [
        (term, *[None] * 5) for term in terms
    ]
    model.save(Folder(spark, str(tmp_path)))
    assert severity.FatalityModel.load(Folder(spark, str(tmp_path))) == model


def test_missing_baseline_error_includes_level_name(spark, tmp_path):
    with pytest.raises(severity.MissingBaselineError, match="小客車"):
        queries.severity_logit(
            spark,
            write_dataset(tmp_path, party_rows=register(record(vehicle_code="C03"))),
        )


def test_empty_register_returns_empty_statistics(spark, empty):
    assert [row[1:] for row in queries.chi_square_tests(spark, empty).collect()] == [
        (0.0, 0, 1.0, None, False)
    ] * 3
    assert queries.model_summary(spark, empty).first() == (
        0,
        0,
        None,
        0,
        6,
        None,
        0.0,
        None,
        False,
    )
    assert [
        row[1:] for row in queries.rain_frequency_model(spark, empty).collect()
    ] == [(0, None, None, None)] * 3
    assert queries.district_logits(spark, empty).isEmpty()
    assert queries.fatality_model_validation(spark, empty).isEmpty()
