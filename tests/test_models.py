"""Tests that evaluate the models on held-out data."""

import numpy as np
import pandas as pd
import pytest

from firmlake.models import (
    activity_from_name,
    capital,
    early_closure,
    forecast,
    segments,
    shell_scores,
)
from firmlake.register import ESTABLISHMENTS, PARTNERS
from tests.support import (
    assert_same_rows,
    company,
    establishment,
    make_df,
    open_duckdb,
    ownership_row,
    person_partner_row,
    run_query,
    collect_sorted_rows,
    silver_companies,
    silver_establishments,
)

TEST_SPLIT_PREDICATE = "cnpj[-1] IN ('0', '5')"


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    """Return each extract directory. Rows are checked on both; only medium is large enough to assess model quality."""
    return request.getfixturevalue(request.param)


def collect_and_check_against_sql(result_df, folder, sql):
    """Assert that the result's leading columns match the SQL query, then return it as a pandas DataFrame."""
    rows = result_df.collect()
    expected = run_query(open_duckdb(folder), sql)
    assert_same_rows([row[: len(expected[0])] for row in rows], expected)
    return pd.DataFrame(rows, columns=result_df.columns)


def test_early_closure_model_meets_auc_threshold_on_test_set(spark, folder, medium_dir):
    labels_sql = f"""SELECT cnpj, cnpj_ordem, {TEST_SPLIT_PREDICATE}, st_cadastral <> 2 AND dt_st_cadastral < dt_inicio + 1826
        FROM ${{valid_establishments}} WHERE year(dt_inicio) < 2019"""
    scored = collect_and_check_against_sql(
        early_closure.early_closure_model(spark, folder), folder, labels_sql
    )
    assert scored.risk.between(0, 1).all()
    if folder == medium_dir:
        test_set = scored[scored.is_test]
        positive_scores = test_set.risk[test_set.closed_early]
        negative_scores = test_set.risk[~test_set.closed_early]
        assert (
            np.sign(
                np.subtract.outer(
                    positive_scores.to_numpy(), negative_scores.to_numpy()
                )
            ).mean()
            + 1
        ) / 2 >= 0.64


def test_division_classifier_beats_majority_baseline_on_test_set(
    spark, folder, medium_dir
):
    labels_sql = f"""SELECT cnpj, cnpj_ordem, nome, {TEST_SPLIT_PREDICATE},
        if(regexp_full_match(cod_cnaes, '[0-9]{{7}}'), cod_cnaes[1:2], NULL)
        FROM estabelecimentos WHERE trim(nome, ' ') <> ''"""
    predictions = collect_and_check_against_sql(
        activity_from_name.activity_from_name_model(spark, folder), folder, labels_sql
    )
    labelled = predictions.dropna(subset="division")
    train_set = labelled[~labelled.is_test]
    test_set = labelled[labelled.is_test]
    assert predictions.predicted_division.isin(train_set.division).all()
    assert (
        predictions.groupby(predictions.nome.str.strip(" ").str.upper())
        .predicted_division.nunique()
        .max()
        == 1
    )
    if folder == medium_dir:
        baseline_accuracy = (test_set.division == train_set.division.mode()[0]).mean()
        assert (
            test_set.division == test_set.predicted_division
        ).mean() >= baseline_accuracy + 0.35


def test_held_out_rows_do_not_leak_into_training(spark):
    raw_rows = [establishment("1", nome="PADARIA", cod_cnaes="1091101")] * 6
    raw_rows += [establishment("2", nome="OFICINA", cod_cnaes="4520001")] * 5
    raw_rows += [
        establishment("5", nome=name, cod_cnaes="9900800")
        for name in ("oficina ", "NUNCA VISTA")
    ] * 50
    predictions_df = activity_from_name.predict_divisions(
        make_df(spark, ESTABLISHMENTS.schema, raw_rows)
    )
    test_df = (
        predictions_df.where("is_test").select("nome", "predicted_division").distinct()
    )
    assert collect_sorted_rows(test_df) == [("NUNCA VISTA", "10"), ("oficina ", "45")]


def test_capital_model_beats_mean_baseline_on_test_set(spark, folder, medium_dir):
    labels_sql = f"SELECT cnpj, {TEST_SPLIT_PREDICATE}, ln(if(capital_social > 0, capital_social, NULL)) FROM ${{valid_companies}}"
    predictions = collect_and_check_against_sql(
        capital.capital_estimate_model(spark, folder), folder, labels_sql
    )
    assert np.isfinite(predictions.predicted_log_capital).all()
    if folder == medium_dir:
        test_set = predictions[predictions.is_test].dropna()
        train_mean = predictions.log_capital[~predictions.is_test].mean()
        error = np.linalg.norm(test_set.predicted_log_capital - test_set.log_capital)
        assert error <= 0.85 * np.linalg.norm(train_mean - test_set.log_capital)


def test_segments_explain_variance_in_activity_profiles(spark, folder, medium_dir):
    counts_sql = "SELECT cod_municipio, count(*) AS n FROM ${active_establishments} GROUP BY 1 HAVING n >= 10"
    assignments = collect_and_check_against_sql(
        segments.municipality_segments(spark, folder), folder, counts_sql
    ).set_index("cod_municipio")
    active_rows = run_query(
        open_duckdb(folder),
        "SELECT cod_municipio, cod_cnaes[1:2] FROM ${active_establishments}",
    )
    profiles = pd.crosstab(
        *map(pd.Series, zip(*active_rows, strict=True)), normalize="index"
    ).loc[assignments.index]
    residuals = profiles - profiles.groupby(assignments.segment).transform("mean")
    assert assignments.distance.to_list() == pytest.approx(
        (residuals**2).sum(axis=1).to_list(), abs=1e-9
    )
    if folder == medium_dir:
        assert set(assignments.segment) == set(range(6))
        assert (
            assignments.distance.sum()
            <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
        )


@pytest.mark.parametrize("profiles", [0, 1, 3])
def test_assigns_one_segment_per_profile_when_fewer_profiles_than_segments(
    spark, profiles
):
    establishments = [
        establishment(cod_municipio=f"{n}{x}", cod_cnaes=f"{n}000000")
        for n in range(profiles)
        for x in "ab"
    ]
    assignments = segments.segment_municipalities(
        silver_establishments(spark, establishments), 6, min_establishments=1
    ).collect()
    assert [row.distance for row in assignments] == [0] * len(establishments)
    assert sorted(row.segment for row in assignments) == sorted([*range(profiles)] * 2)


def test_forecast_beats_seasonal_naive_baseline(spark, folder, medium_dir):
    counts_sql = """SELECT upper(uf), printf('2023-%02d', m),
        count(*) FILTER (month(dt_inicio) = m AND year(dt_inicio) = 2023),
        count(*) FILTER (month(dt_inicio) = m AND year(dt_inicio) = 2022)
        FROM (SELECT *, unnest(range(1, 13)) AS m FROM ${valid_establishments})
        GROUP BY 1, 2 HAVING year(min(dt_inicio)) < 2023"""
    monthly = collect_and_check_against_sql(
        forecast.openings_forecast(spark, folder), folder, counts_sql
    )
    assert monthly.forecast.between(0, np.inf, inclusive="left").all()
    if folder == medium_dir:
        assert (monthly.forecast - monthly.actual).abs().sum() <= 0.95 * (
            monthly.last_year - monthly.actual
        ).abs().sum()


def test_forecast_extrapolates_constant_history_and_ignores_future_data(spark):
    history = [
        establishment(dt_inicio=f"{year}{month:02d}15")
        for year in range(2015, 2023)
        for month in range(1, 13)
    ]
    future_spike = [
        establishment(dt_inicio="20230601"),
        establishment(dt_inicio="20240101", uf="RJ"),
    ] * 99
    monthly = forecast.forecast_openings(
        silver_establishments(spark, history + future_spike), 2023
    ).collect()
    assert [row.forecast for row in monthly] == pytest.approx([1.0] * 12)


def test_shell_company_scores_higher_than_ordinary_companies(spark):
    ordinary_cnpjs = [f"1{n:07d}" for n in range(20)]
    colocated_cnpjs = [f"2{n:07d}" for n in range(50)]
    shell_cnpj = colocated_cnpjs[0]
    shared_office = {
        "logradouro": "RUA UM",
        "numero": "1",
        "email": "livros@example.com",
    }
    companies = [company(cnpj) for cnpj in ordinary_cnpjs + colocated_cnpjs[1:]] + [
        company(shell_cnpj, capital_social="-1,00")
    ]
    establishments = [
        establishment(cnpj, logradouro="RUA DOIS", numero=cnpj, ddd1="", telefone1="")
        for cnpj in ordinary_cnpjs[1:]
    ]
    establishments += [
        establishment(cnpj, **shared_office) for cnpj in colocated_cnpjs[1:]
    ] + [establishment(shell_cnpj, st_cadastral="08", **shared_office)]
    partners = [
        person_partner_row(cnpj, "ANA LIMA", "***123456**") for cnpj in colocated_cnpjs
    ] + [ownership_row(shell_cnpj, shell_cnpj)]
    partners += [person_partner_row(cnpj, None, None) for cnpj in ordinary_cnpjs]

    scored_df = shell_scores.score_companies(
        silver_companies(spark, companies),
        silver_establishments(spark, establishments * 2),
        make_df(spark, PARTNERS.schema, partners),
    )
    assert collect_sorted_rows(scored_df.select("cnpj", "score", "reasons")) == [
        *((cnpj, 0.0, "") for cnpj in ordinary_cnpjs),
        (shell_cnpj, 1.0, ",".join(shell_scores.WEIGHTS)),
        *(
            (cnpj, 0.5, "crowded_address,shared_contact,serial_partner")
            for cnpj in colocated_cnpjs[1:]
        ),
    ]


def test_every_company_gets_a_shell_score(spark, odd_dir):
    companies_sql = "SELECT cnpj, razao_social FROM ${valid_companies}"
    scored = collect_and_check_against_sql(
        shell_scores.shell_company_scores(spark, odd_dir), odd_dir, companies_sql
    )
    assert all(
        scored[name].between(0, 1).all() for name in ["score", *shell_scores.WEIGHTS]
    )


def test_division_classifier_handles_large_vocabulary(spark):
    names_df = spark.range(140_000).selectExpr(
        "if(id < 70000, '00000001', '00000005') AS cnpj",
        "'0001' AS cnpj_ordem",
        "concat('WORD', id % 70000) AS nome",
        "concat(10 + id % 7, '00000') AS cod_cnaes",
    )
    assert (
        activity_from_name.compute_test_accuracy(
            activity_from_name.predict_divisions(names_df)
        )
        == 1
    )


@pytest.mark.parametrize("cnpjs", [[], ["00000005"]], ids=["empty", "held out only"])
def test_models_predict_constant_when_training_set_is_empty(spark, cnpjs):
    establishments = [establishment(cnpj, nome="LOJA") for cnpj in cnpjs]
    raw_df = make_df(spark, ESTABLISHMENTS.schema, establishments)
    companies_df = silver_companies(spark, map(company, cnpjs))
    results = {
        "": activity_from_name.predict_divisions(raw_df),
        0.0: capital.estimate_capital(companies_df, raw_df),
        0.5: early_closure.score_early_closure(
            silver_establishments(spark, establishments), companies_df, 2023
        ),
    }
    for constant, result_df in results.items():
        assert [row[-1] for row in result_df.collect()] == [constant] * len(cnpjs)
