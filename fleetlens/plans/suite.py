"""Family runs and the whole batch: nine reports, their metrics, manifest and files.

Each family scans its table with the columns each report needs (re-reading
Parquet is cheaper than copying a fact table).  Shared intermediate results
that are small or expensive (the per-bus latest snapshot, the scored finance
rows, the dense daily series) are checkpointed once and read by every report
that needs them.  A family returns its reports as lazy
DataFrames plus one metric row per report; writing is a separate step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans import delay_model, feedback_model, finance, fleet_model, maintenance, operations
from fleetlens.plans.forecast_model import SeasonalForecast
from fleetlens.session import materialize, work_dir
from fleetlens.sources.export import export_reports
from fleetlens.sources.jobs import write_quarantined
from fleetlens.sources.tables import load_tables
from fleetlens.sources.validation import assert_valid, validate_tables

METRIC_SCHEMA = "info_code string, method string, metric_name string, metric_value double, notes string"

# Headline metric of each report: code, method and metric name.
METRICS = {
    "I1.1": ("Forecasting", "MAPE"),
    "I1.2": ("Classification", "Accuracy"),
    "I1.3": ("Clustering", "Silhouette Score"),
    "I2.1": ("Classification", "Accuracy"),
    "I2.2": ("Risk Scoring", "High Priority Fleet Count"),
    "I2.3": ("Association / Rule-Based Alert", "Critical Part Count"),
    "I3.1": ("Classification / Rule-Based Reconciliation", "Non-Matched Transaction Count"),
    "I3.2": ("Estimation", "Loss Route Count"),
    "I3.3": ("Estimation / Classification", "Anomaly Group Count"),
}

def report_order() -> dict[str, list]:
    """Sort order of each report in its exported file (built when a session exists)."""
    return {
        "I1_1_forecast_demand": ["forecast_date", "route_id", "departure_slot"],
        "I1_2_delay_risk": ["risk_rank"],
        "I1_3_feedback_clusters": [F.col("feedback_count").desc(), "feedback_cluster"],
        "I2_1_fleet_health": [F.col("risk_score").desc_nulls_last(), F.col("health_score").asc_nulls_last(), "fleet_id"],
        "I2_2_service_priority": [F.col("service_priority_score").desc_nulls_last(), "fleet_id"],
        "I2_3_sparepart_kir_alerts": [F.col("alert_type").desc(), F.col("alert_level").asc(),
                                      F.col("critical_records").desc_nulls_last(), "entity_id"],
        "I3_1_settlement_recon": [F.col("avg_abs_settlement_diff").desc_nulls_last(), "sales_channel"],
        "I3_2_route_profitability": [F.col("net_profit").desc(), "route_id"],
        "I3_3_budget_anomalies": [F.col("anomaly_flag").asc(), F.col("avg_budget_usage_pct").desc_nulls_last()],
    }


def metric_value(code: str, value: Column, notes: str) -> Column:
    method, name = METRICS[code]
    return F.struct(
        F.lit(code).alias("info_code"), F.lit(method).alias("method"), F.lit(name).alias("metric_name"),
        value.cast("double").alias("metric_value"), F.lit(notes).alias("notes"),
    )


def metric_rows(df: DataFrame, *metrics: Column) -> DataFrame:
    """One aggregate over ``df`` turned into one metric row per given struct."""
    return df.select(F.inline(F.array(*metrics)))


def literal_metric(spark: SparkSession, code: str, value, notes: str) -> DataFrame:
    method, name = METRICS[code]
    return spark.createDataFrame([(code, method, name, None if value is None else float(value), notes)], METRIC_SCHEMA)


@dataclass
class Family:
    reports: dict[str, DataFrame]
    metrics: DataFrame
    branches: dict[str, str] = field(default_factory=dict)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


RULE_SERIES = "holt_winters series=0; rolling_average series=all"


def operations_metrics(
    spark: SparkSession, mape: float | None, series: str, accuracy: float | None, branch: str,
    clusters: feedback_model.FeedbackClusters | None,
) -> DataFrame:
    """Headline metrics of the forecast, the delay model and the feedback clusters, null where a rule was used."""
    return _union([
        literal_metric(spark, "I1.1", mape, series),
        literal_metric(spark, "I1.2", accuracy, f"branch={branch}; target=delay_minutes>=30"),
        literal_metric(spark, "I1.3", None if clusters is None else clusters.silhouette,
                       "branch=rule" if clusters is None else f"branch=kmeans; k={clusters.k}; centroid silhouette"),
    ])


def operations_family(trips: DataFrame, method: str = "auto", seed: int = 42) -> Family:
    """Forecast, delay risk and feedback clusters from one read of trips."""
    spark = trips.sparkSession
    if method == "rule":
        forecast, mape = operations.forecast_demand_rule(trips), None
        series_notes = RULE_SERIES
        delay = operations.delay_risk_rule(trips)
        delay_m = delay_model.DelayModel(None, "rule", 0, None)
        clusters, fitted = operations.feedback_clusters_rule(trips), None
    else:
        seasonal = SeasonalForecast(trips)
        forecast = materialize(seasonal.forecast())
        mape, _ = seasonal.headline_mape()
        series = forecast.select(*operations.SERIES_KEYS, "model_method").distinct().groupBy("model_method").count()
        by_method = {r.model_method: r["count"] for r in series.collect()}
        series_notes = "; ".join(f"{m} series={by_method.get(m, 0)}" for m in ("holt_winters", "rolling_average"))
        delay_m = delay_model.fit_delay_model(trips, seed)
        delay = operations.summarize_delay_risk(delay_m.scored)
        fitted = feedback_model.fit_feedback_clusters(trips, seed)
        clusters = feedback_model.feedback_clusters_model(trips, fitted, seed)
    metrics = operations_metrics(spark, mape, series_notes, delay_m.accuracy, delay_m.method, fitted)
    reports = {"I1_1_forecast_demand": forecast, "I1_2_delay_risk": delay, "I1_3_feedback_clusters": clusters}
    return Family(reports, metrics, {"delay": delay_m.method, "feedback": "rule" if fitted is None else "kmeans"})


def fleet_family(maint: DataFrame, method: str = "auto", seed: int = 42) -> Family:
    """Fleet health, service priority and alerts from one read of maintenance."""
    spark = maint.sparkSession
    needed = maintenance.HEALTH_INPUTS + maintenance.SERVICE_INPUTS + maintenance.KIR_INPUTS
    if method != "rule":
        needed = needed + fleet_model.FEATURES
    snapshot = materialize(maintenance.vehicle_latest_snapshot(maint, needed))
    if method == "rule":
        health, acc, branch = maintenance.fleet_health_rule(snapshot), None, "rule"
    else:
        model = fleet_model.fit_fleet_model(maint, seed)
        health = maintenance.fleet_health_rows(model.predict(snapshot), F.col("predicted_fleet_status"))
        acc, branch = model.accuracy, model.method
    service = maintenance.service_priority(snapshot)
    parts = maintenance.spare_part_stock_status(maint)
    alerts = maintenance.sparepart_kir_alerts(parts, maintenance.kir_certificate_status(snapshot))
    metrics = _union([
        literal_metric(spark, "I2.1", acc, f"branch={branch}"),
        metric_rows(service.agg(F.count_if(F.col("service_priority_python") == "High").alias("v")),
                    metric_value("I2.2", F.col("v"), "vehicles banded High")),
        metric_rows(parts.agg(F.count_if(F.col("alert_level") == "Critical").alias("v")),
                    metric_value("I2.3", F.col("v"), "spare parts at Critical")),
    ])
    reports = {"I2_1_fleet_health": health, "I2_2_service_priority": service, "I2_3_sparepart_kir_alerts": alerts}
    return Family(reports, metrics, {"fleet": branch})


def finance_family(fin: DataFrame, method: str = "auto", seed: int = 42) -> Family:
    """Settlement reconciliation, route profitability and budget anomalies."""
    recon = finance.settlement_recon(fin)
    profit = finance.route_profitability(fin)
    if method == "rule":
        budget, branch = finance.budget_anomalies_rule(fin), "zscore"
    else:
        budget = finance.budget_anomalies_model(fin, seed)
        branch = "isolation_forest" if fin.limit(finance.MIN_ROWS_FOR_FOREST).count() >= finance.MIN_ROWS_FOR_FOREST else "zscore"
    metrics = _union([
        metric_rows(fin.agg(finance.non_matched_count(fin).alias("v")),
                    metric_value("I3.1", F.col("v"), "input rows whose status is not cocok")),
        metric_rows(profit.agg(F.count_if(F.col("profitability_status") == "Rugi").alias("v")),
                    metric_value("I3.2", F.col("v"), "routes at Rugi")),
        metric_rows(budget.agg(F.count_if(F.col("anomaly_flag") == "Anomaly").alias("v")),
                    metric_value("I3.3", F.col("v"), f"branch={branch}; flagged output groups")),
    ])
    reports = {"I3_1_settlement_recon": recon, "I3_2_route_profitability": profit, "I3_3_budget_anomalies": budget}
    return Family(reports, metrics, {"budget": branch})


def model_metrics_rule(tables: dict[str, DataFrame]) -> DataFrame:
    """The nine headline metrics with every report on its rule branch.

    The rules for trips have no quality to measure, so their reports need not be built.
    """
    fams = [fleet_family(tables["maintenance"], "rule"), finance_family(tables["finance"], "rule")]
    trips = operations_metrics(tables["trips"].sparkSession, None, RULE_SERIES, None, "rule", None)
    return _union([trips, *(f.metrics for f in fams)])


def run_manifest(
    spark: SparkSession, source: str, run_time: dt.datetime, families: list[Family], files: dict[str, str]
) -> DataFrame:
    """What was read, when, how each family was run, and the file of every report in ``files``."""
    items = [
        ("project", "fleetlens bus operator reports"),
        ("source_dataset", source),
        ("generated_at", run_time.strftime("%Y-%m-%d %H:%M:%S")),
        ("forecast_horizon_days", "7"),
    ]
    items += [(f"branch_{k}", v) for fam in families for k, v in fam.branches.items()]
    items += [(f"csv_{name}", file) for name, file in files.items()]
    return spark.createDataFrame(items, "item string, value string")


def run_families(
    spark: SparkSession, tables: dict[str, DataFrame], source: str, out_dir: str, method: str = "auto",
    run_time: dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the three families, write nine reports, metrics and manifest; return (metrics, files, manifest)."""
    fams = [
        operations_family(tables["trips"], method),
        fleet_family(tables["maintenance"], method),
        finance_family(tables["finance"], method),
    ]
    metrics = materialize(_union([f.metrics for f in fams]))
    reports = {name: df for f in fams for name, df in f.reports.items()} | {"model_metrics": metrics}
    files = export_reports(spark, reports, out_dir, report_order())
    written = {r.report_name: r.file for r in files.collect()}  # one row per report
    manifest = run_manifest(spark, source, run_time or dt.datetime.now(dt.timezone.utc), fams, written)
    return metrics, files.unionByName(export_reports(spark, {"readme": manifest}, out_dir)), manifest


def run_all_reports(spark: SparkSession, source: str, out_dir: str, method: str = "auto") -> DataFrame:
    """Strict batch run: validate, then run and write everything; fails on invalid input."""
    from fleetlens.sources.validation import read_raw_tables

    assert_valid(validate_tables(read_raw_tables(spark, source)))
    metrics, *_ = run_families(spark, load_tables(spark, source), source, out_dir, method)
    return metrics.orderBy("info_code")


def run_all_reports_quarantined(spark: SparkSession, source: str, out_dir: str, method: str = "auto") -> DataFrame:
    """Batch run on dirty input: quarantine invalid rows, write them, run on valid rows."""
    return run_quarantined(spark, source, out_dir, method)[0].orderBy("info_code")


def run_quarantined(
    spark: SparkSession, source: str, out_dir: str, method: str = "auto"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As ``run_families``, on the rows of ``source`` that pass the checks."""
    valid, _ = write_quarantined(load_tables(spark, source), out_dir)
    return run_families(spark, valid, source, out_dir, method)


# ---- jobs ---------------------------------------------------------------------------------


def model_metrics_rule_job(spark: SparkSession, source: str) -> DataFrame:
    return model_metrics_rule(load_tables(spark, source))


def _family_job(spark: SparkSession, source: str, table: str, build, name: str) -> DataFrame:
    fam = build(load_tables(spark, source, [table])[table])
    out = work_dir(spark, name)
    export_reports(spark, fam.reports, out, report_order())
    return fam.metrics


def operations_reports_job(spark: SparkSession, source: str) -> DataFrame:
    return _family_job(spark, source, "trips", operations_family, "operations_reports")


def fleet_reports_job(spark: SparkSession, source: str) -> DataFrame:
    return _family_job(spark, source, "maintenance", fleet_family, "fleet_reports")


def finance_reports_job(spark: SparkSession, source: str) -> DataFrame:
    return _family_job(spark, source, "finance", finance_family, "finance_reports")


def export_reports_csv_job(spark: SparkSession, source: str) -> DataFrame:
    """Write the nine reports (rule branches), metrics and manifest; check each file."""
    tables = load_tables(spark, source)
    _, files, _ = run_families(spark, tables, source, work_dir(spark, "export_reports_csv"), "rule")
    return files.drop("file")


def run_manifest_job(spark: SparkSession, source: str) -> DataFrame:
    """Run everything on the valid rows and return the manifest of the files written."""
    return run_quarantined(spark, source, work_dir(spark, "run_manifest"))[2]


def run_all_reports_job(spark: SparkSession, source: str) -> DataFrame:
    return run_all_reports(spark, source, work_dir(spark, "run_all_reports"))


def run_all_reports_quarantined_job(spark: SparkSession, source: str) -> DataFrame:
    return run_all_reports_quarantined(spark, source, work_dir(spark, "run_all_reports_quarantined"))
