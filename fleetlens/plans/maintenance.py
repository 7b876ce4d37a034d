"""Fleet maintenance reports: health, service priority, spare parts and certificates.

All three per-bus reports start from one latest-record snapshot per bus
(:func:`vehicle_latest_snapshot`); the family run computes it once and reuses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    band,
    finite_or_null,
    lower_is,
    lower_is_not,
    mode_of,
    round_half_even,
    utc_day,
)
from fleetlens.operators.scaling import min_max_0_100
from fleetlens.operators.snapshot import latest_by_key
from fleetlens.sources.tables import load_table

READY, NEEDS_SERVICE, UNFIT = "Siap Jalan", "Butuh Servis", "Tidak Layak Jalan"
SERVICE_EDGES = (-0.01, 35, 65, 100)
SERVICE_LABELS = ("Low", "Medium", "High")
# Weights of the service-priority score, in the order they are added.
SERVICE_WEIGHTS = (
    ("km", 0.25),
    ("days", 0.20),
    ("health", 0.25),
    ("downtime", 0.15),
    ("recurring", 0.15),
)
KIR_EXPIRED, KIR_DUE, KIR_OK = "Expired/Invalid", "Due <= 30 Days", "OK"

HEALTH_COLUMNS = (
    "fleet_id", "fleet_type", "bus_class", "health_score", "risk_score", "engine_score",
    "brake_score", "tire_score", "inspection_result", "fleet_status",
)


# Columns of the latest record each per-bus report reads (the snapshot carries
# whole rows through its aggregate, so pruning happens before it).
HEALTH_INPUTS = (*HEALTH_COLUMNS, "maintenance_priority", "days_to_service")
SERVICE_INPUTS = (
    "fleet_id", "fleet_type", "bus_class", "km_since_service", "days_to_service", "health_score", "risk_score",
    "downtime_hours", "recurring_issue", "maintenance_priority", "action_recommendation",
)
KIR_INPUTS = ("fleet_id", "kir_expiry_date", "days_to_kir_expiry", "kir_status", "inspection_result",
              "action_recommendation")


def vehicle_latest_snapshot(maintenance: DataFrame, columns=None) -> DataFrame:
    """Latest record per bus (greatest date, then greatest id) plus record_count.

    ``columns`` limits the carried columns to those a report reads.
    """
    if columns:
        keep = dict.fromkeys(["maintenance_id", "date", "fleet_id", *columns])
        maintenance = maintenance.select(*keep)
    return latest_by_key(maintenance, "fleet_id", ["date", "maintenance_id"], count_as="record_count")


def roadworthiness_rule() -> Column:
    """Rule status of a maintenance record; comparisons with null or NaN are false."""
    health = finite_or_null("health_score")
    risk = F.col("risk_score")
    unfit = (
        F.coalesce(health < 65, F.lit(False))
        | F.coalesce(risk >= 70, F.lit(False))
        | lower_is_not("inspection_result", "lulus")
    )
    needs = (
        F.coalesce(health < 78, F.lit(False))
        | F.coalesce(risk >= 40, F.lit(False))
        | F.coalesce(F.col("days_to_service") <= 7, F.lit(False))
    )
    return F.when(unfit, F.lit(UNFIT)).when(needs, F.lit(NEEDS_SERVICE)).otherwise(F.lit(READY))


def fleet_health_rows(snapshot: DataFrame, prediction: Column) -> DataFrame:
    return snapshot.select(
        utc_day("date").alias("date"),
        *HEALTH_COLUMNS,
        prediction.alias("predicted_fleet_status"),
        "maintenance_priority",
    )


def fleet_health_rule(snapshot: DataFrame) -> DataFrame:
    return fleet_health_rows(snapshot, roadworthiness_rule())


def with_service_priority(snapshot: DataFrame) -> DataFrame:
    """Add service_priority_score (0-100, two decimals) and its band."""
    parts = {
        "_sp_km": F.col("km_since_service"),
        "_sp_days": F.greatest(F.lit(30) - F.col("days_to_service"), F.lit(0)),
        "_sp_health": F.greatest(F.lit(100.0) - finite_or_null("health_score"), F.lit(0.0)),
        "_sp_downtime": F.col("downtime_hours"),
        "_sp_recurring": F.when(lower_is("recurring_issue", "ya"), F.lit(1)).otherwise(F.lit(0)),
    }
    scaled = min_max_0_100(snapshot, parts)
    score = None
    for name, weight in SERVICE_WEIGHTS:
        term = F.lit(weight) * F.col(f"_sp_{name}")
        score = term if score is None else score + term
    return (
        scaled.withColumn("service_priority_score", round_half_even(score, 2))
        .withColumn(
            "service_priority_python", band("service_priority_score", SERVICE_EDGES, SERVICE_LABELS)
        )
        .drop(*parts)
    )


def service_priority(snapshot: DataFrame) -> DataFrame:
    return with_service_priority(snapshot).select(
        utc_day("date").alias("date"),
        "fleet_id", "fleet_type", "bus_class", "km_since_service", "days_to_service",
        "health_score", "risk_score", "downtime_hours", "recurring_issue", "maintenance_priority",
        "service_priority_score", "service_priority_python", "action_recommendation",
    )


def spare_part_stock_status(maintenance: DataFrame) -> DataFrame:
    """Stock position and alert level of every spare part over the whole history."""
    keys = ["spare_part_id", "spare_part_name", "spare_part_category"]
    valid = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull()
    agg = (
        maintenance.filter(valid)
        .groupBy(*keys)
        .agg(
            F.avg("stock_qty").alias("avg_stock_qty"),
            F.min("stock_qty").alias("min_stock_qty"),
            F.avg("min_stock").alias("avg_min_stock"),
            F.avg("reorder_point").alias("avg_reorder_point"),
            F.count_if(lower_is("reorder_status", "critical")).alias("critical_records"),
            mode_of("reorder_status").alias("reorder_status"),
        )
    )
    level = (
        F.when(F.coalesce(F.col("min_stock_qty") <= F.col("avg_min_stock"), F.lit(False)), F.lit("Critical"))
        .when(F.coalesce(F.col("avg_stock_qty") <= F.col("avg_reorder_point"), F.lit(False)), F.lit("Reorder"))
        .otherwise(F.lit("OK"))
    )
    detail = F.concat(
        F.lit("Stock min "), F.col("min_stock_qty").cast("string"),
        F.lit("; avg stock "), F.format_string("%.1f", round_half_even("avg_stock_qty", 1)),
        F.lit("; reorder point "), F.format_string("%.1f", round_half_even("avg_reorder_point", 1)),
    )
    detail = F.when(
        F.col("min_stock_qty").isNull() | F.col("avg_stock_qty").isNull() | F.col("avg_reorder_point").isNull(),
        F.lit(None).cast("string"),
    ).otherwise(detail)
    return agg.withColumns({"alert_level": level, "alert_detail": detail})


def kir_alert_level() -> Column:
    days = F.col("days_to_kir_expiry")
    expired = lower_is_not("kir_status", "aktif") | F.coalesce(days <= 0, F.lit(False))
    return (
        F.when(expired, F.lit(KIR_EXPIRED))
        .when(F.coalesce(days <= 30, F.lit(False)), F.lit(KIR_DUE))
        .otherwise(F.lit(KIR_OK))
    )


def kir_expiry_day() -> Column:
    s = F.regexp_replace(F.col("kir_expiry_date"), r"^\s+|\s+$", "")
    return F.coalesce(
        F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))),
        F.to_date(F.try_to_timestamp(s, F.lit("dd/MM/yyyy"))),
    )


def kir_certificate_status(snapshot: DataFrame) -> DataFrame:
    detail = F.concat(
        F.lit("KIR status "), F.col("kir_status"),
        F.lit("; expires in "), F.col("days_to_kir_expiry").cast("string"), F.lit(" days"),
    )
    return snapshot.select(
        "fleet_id",
        kir_expiry_day().alias("kir_expiry_date"),
        "days_to_kir_expiry", "kir_status", "inspection_result", "action_recommendation",
        kir_alert_level().alias("alert_level"),
        detail.alias("alert_detail"),
    )


ALERT_COLUMNS = (
    "alert_type", "alert_level", "entity_id", "entity_name", "alert_detail", "spare_part_category",
    "avg_stock_qty", "min_stock_qty", "avg_min_stock", "avg_reorder_point", "critical_records",
    "reorder_status", "kir_expiry_date", "days_to_kir_expiry", "kir_status", "inspection_result",
    "action_recommendation",
)


def sparepart_kir_alerts(parts: DataFrame, kir: DataFrame) -> DataFrame:
    """One feed of non-OK spare-part and certificate alerts (union by name)."""
    part_rows = parts.filter(F.col("alert_level") != "OK").select(
        F.lit("Spare Part").alias("alert_type"), "alert_level",
        F.col("spare_part_id").alias("entity_id"), F.col("spare_part_name").alias("entity_name"),
        "alert_detail", "spare_part_category", "avg_stock_qty", "min_stock_qty", "avg_min_stock",
        "avg_reorder_point", "critical_records", "reorder_status",
    )
    kir_rows = kir.filter(F.col("alert_level") != "OK").select(
        F.lit("KIR").alias("alert_type"), "alert_level",
        F.col("fleet_id").alias("entity_id"), F.col("fleet_id").alias("entity_name"),
        "alert_detail", "kir_expiry_date", "days_to_kir_expiry", "kir_status", "inspection_result",
        "action_recommendation",
    )
    return part_rows.unionByName(kir_rows, allowMissingColumns=True).select(*ALERT_COLUMNS)


def fleet_status_rule_agreement(maintenance: DataFrame) -> DataFrame:
    """Agreement of the rule with the recorded status, per status plus an overall row."""
    rows = maintenance.filter(F.col("fleet_status").isNotNull()).withColumn("_rule", roadworthiness_rule())
    return (
        rows.rollup("fleet_status")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_if(F.col("_rule") == F.col("fleet_status")).alias("agree_count"),
        )
        .withColumn("agreement", F.col("agree_count") / F.col("record_count"))
    )


def fleet_alert_digest(snapshot: DataFrame) -> DataFrame:
    """Per bus: rule status, service band and certificate level in one line."""
    scored = with_service_priority(snapshot).select(
        "fleet_id",
        roadworthiness_rule().alias("predicted_fleet_status"),
        "service_priority_score",
        "service_priority_python",
        kir_alert_level().alias("kir_alert_level"),
    )
    count = (
        (F.col("predicted_fleet_status") == UNFIT).cast("int")
        + F.coalesce((F.col("service_priority_python") == "High").cast("int"), F.lit(0))
        + (F.col("kir_alert_level") != KIR_OK).cast("int")
    )
    return scored.withColumn("alert_count", count.cast("bigint"))


# ---- jobs ---------------------------------------------------------------------------------


def _snapshot(spark: SparkSession, source: str, columns=None) -> DataFrame:
    return vehicle_latest_snapshot(load_table(spark, source, "maintenance"), columns)


def vehicle_latest_snapshot_job(spark: SparkSession, source: str) -> DataFrame:
    return _snapshot(spark, source)


def fleet_health_rule_job(spark: SparkSession, source: str) -> DataFrame:
    return fleet_health_rule(_snapshot(spark, source, HEALTH_INPUTS))


def service_priority_job(spark: SparkSession, source: str) -> DataFrame:
    return service_priority(_snapshot(spark, source, SERVICE_INPUTS))


def spare_part_stock_status_job(spark: SparkSession, source: str) -> DataFrame:
    return spare_part_stock_status(load_table(spark, source, "maintenance"))


def kir_certificate_status_job(spark: SparkSession, source: str) -> DataFrame:
    return kir_certificate_status(_snapshot(spark, source, KIR_INPUTS))


def sparepart_kir_alerts_job(spark: SparkSession, source: str) -> DataFrame:
    m = load_table(spark, source, "maintenance")
    return sparepart_kir_alerts(spare_part_stock_status(m), kir_certificate_status(vehicle_latest_snapshot(m, KIR_INPUTS)))


def fleet_status_rule_agreement_job(spark: SparkSession, source: str) -> DataFrame:
    return fleet_status_rule_agreement(load_table(spark, source, "maintenance"))


def fleet_alert_digest_job(spark: SparkSession, source: str) -> DataFrame:
    return fleet_alert_digest(_snapshot(spark, source, HEALTH_INPUTS + SERVICE_INPUTS + KIR_INPUTS))
