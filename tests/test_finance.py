import pytest

from conftest import assert_same_rows, sf_dir
from fleetlens.plans import finance
from fleetlens.plans.reference_sql import reference_sql
from fleetlens.sources import tables

JOBS = {
    "settlement_recon": finance.settlement_recon_job,
    "route_profitability": finance.route_profitability_job,
    "budget_zscore_scores": finance.budget_zscore_scores_job,
    "budget_anomalies_rule": finance.budget_anomalies_rule_job,
    "budget_standard_scaled": finance.budget_standard_scaled_job,
    "clean_for_export": finance.clean_for_export_job,
    "finance_monthly_statement": finance.monthly_statement_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    src = sf_dir(scale)
    assert_same_rows(JOBS[name](spark, src), reference_sql(name), src)


def test_coerce_dates(spark):
    src = sf_dir("odd")
    df = tables.coerce_dates(tables.load_table(spark, src, "finance"))
    assert_same_rows(df, reference_sql("coerce_dates"), src)


def test_profit_status_examples(spark):
    df = spark.createDataFrame([(-0.01,), (0.0,), (0.1,), (None,)], "m double")
    got = [r[0] for r in df.select(finance.profitability_status(df.m)).collect()]
    assert got == ["Rugi", "Margin Tipis", "Untung", "Untung"]


def test_zscore_example(spark):
    # Two rows with usage 1 and 3 give z of -1 and 1.
    df = spark.createDataFrame(
        [(1, 1.0, 0), (2, 3.0, 0)], "finance_id long, budget_usage_pct double, variance_amount long"
    )
    got = {r.finance_id: r.usage_z for r in finance.budget_zscore_scores(df).collect()}
    assert got == {1: -1.0, 2: 1.0}


def test_lenient_day_parsing_edge_cases(spark):
    import datetime as dt

    from fleetlens.functions.columns import parse_day_text

    # Made-up date texts in the layouts and junk the exports carry.
    cases = [
        ("2026-03-14", dt.date(2026, 3, 14)),
        ("  2025-01-05", dt.date(2025, 1, 5)),
        ("2025-07-03 02:28:00", dt.date(2025, 7, 3)),
        ("29/04/2026", dt.date(2026, 4, 29)),
        ("31/02/2026", None),
        ("2026-02-30", None),
        ("N/A", None),
        ("tgl?", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "date string")
    got = [r[0] for r in df.select(parse_day_text("date")).collect()]
    assert got == [want for _, want in cases]
