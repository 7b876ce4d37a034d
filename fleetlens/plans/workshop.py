"""Roadworthiness over time, and what the workshop did about it.

These reports apply the threshold rule to the whole inspection history and
compare it with the workshop's job list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import label_key
from fleetlens.operators.scaling import attach_statistics
from fleetlens.operators.survival import kaplan_meier
from fleetlens.plans.maintenance import NEEDS_SERVICE, READY, UNFIT, roadworthiness_rule
from fleetlens.plans.star_schema import dimension
from fleetlens.sources.tables import load_table, load_tables

SERVICE, BREAKDOWN = "servis", "darurat"
REPAIR_TYPES = (SERVICE, "perbaikan", BREAKDOWN)
BREAKDOWN_DAYS = 30
_MICROS_PER_DAY = 86_400_000_000


def inspections(maintenance: DataFrame) -> DataFrame:
    """One row per bus and timestamp: the worst status that the rule gives its records, and the fewest days to expiry."""
    severity = F.array_position(F.array(*map(F.lit, (READY, NEEDS_SERVICE, UNFIT))), F.col("_status"))
    return (
        maintenance.filter(F.col("fleet_id").isNotNull() & F.col("date").isNotNull())
        .select("fleet_id", "date", roadworthiness_rule().alias("_status"), "days_to_kir_expiry")
        .groupBy("fleet_id", "date")
        .agg(F.max_by("_status", severity).alias("predicted_fleet_status"), F.min("days_to_kir_expiry").alias("days_to_kir_expiry"))
    )


def _unbroken(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Join successive periods of one status within each group of ``keys``."""
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    changed = ~F.col("predicted_fleet_status").eqNullSafe(F.lag("predicted_fleet_status").over(in_time))
    return (
        periods.withColumn("_changed", changed.cast("int"))
        .withColumn("_run", F.sum("_changed").over(in_time))
        .groupBy(*keys, "_run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.first("predicted_fleet_status").alias("predicted_fleet_status"),
            F.sum("inspection_count").alias("inspection_count"),
        )
        .drop("_run")
    )


def fleet_status_history(maintenance: DataFrame) -> DataFrame:
    """Periods of unbroken status per bus; the last one of each bus is open.

    Inspections are joined within each month first, so that a bus with very
    many of them is spread over tasks and only its changes meet in one.
    """
    single = inspections(maintenance).select(
        "fleet_id", F.trunc("date", "month").alias("_month"), F.col("date").alias("valid_from"),
        "predicted_fleet_status", F.lit(1).cast("bigint").alias("inspection_count"),
    )
    periods = _unbroken(_unbroken(single, ["fleet_id", "_month"]), ["fleet_id"])
    until = F.lead("valid_from").over(Window.partitionBy("fleet_id").orderBy("valid_from"))
    return periods.select(
        "fleet_id", "valid_from", until.alias("valid_to"), "predicted_fleet_status", "inspection_count"
    )


def fleet_service_backlog(maintenance: DataFrame, jobs: DataFrame) -> DataFrame:
    """Buses that their latest record does not call ready: since when, and what the workshop did after it."""
    records = maintenance.filter(F.col("fleet_id").isNotNull() & F.col("date").isNotNull()).select(
        "fleet_id", "date", "maintenance_id", roadworthiness_rule().alias("_status")
    )
    flagged = (
        records.groupBy("fleet_id")
        .agg(
            F.max(F.struct("date", "maintenance_id", "_status")).alias("_latest"),
            F.max(F.when(F.col("_status") == READY, F.col("date"))).alias("_last_ready"),
        )
        .select(
            "fleet_id", F.col("_latest._status").alias("predicted_fleet_status"),
            F.col("_latest.date").alias("inspected_at"), "_last_ready",
        )
        .filter(F.col("predicted_fleet_status") != READY)
    )
    since = (
        records.join(flagged.select("fleet_id", "_last_ready"), "fleet_id")
        .filter(F.col("_last_ready").isNull() | (F.col("date") > F.col("_last_ready")))
        .groupBy("fleet_id")
        .agg(F.min("date").alias("flagged_since"))
    )
    repairs = jobs.filter(label_key("job_type").isin(*REPAIR_TYPES)).dropDuplicates(["job_id"])
    followups = (
        repairs.join(flagged.select("fleet_id", "inspected_at"), "fleet_id")
        .filter(F.col("opened_at") >= F.col("inspected_at"))
        .groupBy("fleet_id")
        .agg(F.count("completed_at").alias("_done"), F.count_if(F.col("completed_at").isNull()).alias("_open"))
    )
    done, still_open = F.coalesce("_done", F.lit(0)), F.coalesce("_open", F.lit(0))
    return flagged.join(since, "fleet_id", "left").join(followups, "fleet_id", "left").select(
        "fleet_id", "predicted_fleet_status", "inspected_at", "flagged_since",
        done.alias("completed_jobs"), still_open.alias("open_jobs"),
        F.when(done > 0, "done").when(still_open > 0, "open").otherwise("none").alias("followup"),
    )


def fleet_rule_breakdown_check(maintenance: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per status of the rule: how many inspections had a breakdown within the next 30 days.

    Time is cut into blocks of 30 days.  A breakdown that follows an inspection
    in time lies in the same block, after it, or in the next one, early enough;
    so the last one of a block and the first one of the next decide, and an
    ordinary join on bus and block finds both.
    """
    span = BREAKDOWN_DAYS * _MICROS_PER_DAY
    opened = F.unix_micros("opened_at")
    broken = jobs.filter((label_key("job_type") == BREAKDOWN) & F.col("fleet_id").isNotNull()).select(
        "fleet_id", opened.alias("_opened"), F.floor(opened / span).alias("_in")
    ).filter("_opened is not null")
    blocks = (
        broken.withColumn("_block", F.explode(F.array("_in", F.col("_in") - 1)))
        .groupBy("fleet_id", "_block")
        .agg(
            F.max(F.when(F.col("_in") == F.col("_block"), F.col("_opened"))).alias("_last_here"),
            F.min(F.when(F.col("_in") > F.col("_block"), F.col("_opened"))).alias("_first_next"),
        )
    )
    # Later inspections than this have not had their 30 days yet.
    until = jobs.agg((F.max(opened) - span).alias("_until"))
    at = F.col("_at")
    judged = (
        attach_statistics(inspections(maintenance).withColumn("_at", F.unix_micros("date")), until)
        .filter(at <= F.col("_until"))
        .withColumn("_block", F.floor(at / span))
        .join(blocks, ["fleet_id", "_block"], "left")
    )
    followed = (F.col("_last_here") > at) | (F.col("_first_next") <= at + span)
    return (
        judged.groupBy("predicted_fleet_status")
        .agg(F.count("*").alias("inspection_count"), F.count_if(followed).alias("breakdown_count"))
        .withColumn("breakdown_share", F.col("breakdown_count") / F.col("inspection_count"))
    )


def service_runs(jobs: DataFrame) -> DataFrame:
    """Per bus and completed service: when the run after it ended, and whether by a breakdown.

    A run lasts until the bus's next service or breakdown is opened, or else to the end of the records.  The next job
    is looked for within the month first and then among the months' first jobs, so that a bus with very many jobs is
    spread over tasks.
    """
    kind = label_key("job_type")
    known = jobs.filter(F.col("fleet_id").isNotNull() & kind.isin(SERVICE, BREAKDOWN)).select("fleet_id", kind.alias("_kind"), "opened_at", "completed_at")
    started = known.filter((F.col("_kind") == SERVICE) & F.col("completed_at").isNotNull()).select("fleet_id", F.col("completed_at").alias("_at")).distinct()
    opened = known.filter("opened_at is not null").groupBy("fleet_id", F.col("opened_at").alias("_at")).agg(
        F.max(F.col("_kind") == BREAKDOWN).alias("_broke")
    )
    moments = started.withColumns({"_starts": F.lit(True), "_broke": F.lit(None).cast("boolean")}).unionByName(
        opened.withColumn("_starts", F.lit(False))
    ).withColumn("_month", F.trunc("_at", "month"))

    next_job = F.min(F.when(~F.col("_starts"), F.struct("_at", "_broke")))
    first_jobs = moments.groupBy("fleet_id", "_month").agg(next_job.alias("_first"))
    later = Window.partitionBy("fleet_id").orderBy("_month").rowsBetween(1, Window.unboundedFollowing)
    first_jobs = first_jobs.select("fleet_id", "_month", F.min("_first").over(later).alias("_in_later_month"))
    after = Window.partitionBy("fleet_id", "_month").orderBy(F.unix_micros("_at")).rangeBetween(1, Window.unboundedFollowing)
    ended = moments.withColumn("_in_month", next_job.over(after)).filter("_starts").join(first_jobs, ["fleet_id", "_month"])
    end = F.coalesce("_in_month", "_in_later_month")
    return attach_statistics(ended, jobs.agg(F.max("opened_at").alias("_last"))).filter("_at < _last").select(
        "fleet_id", F.col("_at").alias("serviced_at"), F.coalesce(end["_at"], F.col("_last")).alias("ended_at"),
        F.coalesce(end["_broke"], F.lit(False)).alias("broke_down"),
    )


def breakdown_survival(maintenance: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per bus model: share of buses that run on without a breakdown so many days after a service."""
    models = dimension({"maintenance": maintenance}, "bus").select(F.col("member_id").alias("fleet_id"), F.col("label").alias("fleet_type"))
    days = F.floor((F.unix_micros("ended_at") - F.unix_micros("serviced_at")) / _MICROS_PER_DAY)
    runs = service_runs(jobs).join(models, "fleet_id", "left").select("fleet_type", days.alias("days"), "broke_down")
    return kaplan_meier(runs, ["fleet_type"], "days", "broke_down").withColumnRenamed("events", "breakdowns")


# ---- jobs ---------------------------------------------------------------------------------


def fleet_status_history_job(spark: SparkSession, source: str) -> DataFrame:
    return fleet_status_history(load_table(spark, source, "maintenance"))


def fleet_service_backlog_job(spark: SparkSession, source: str) -> DataFrame:
    return fleet_service_backlog(**_with_jobs(spark, source))


def fleet_rule_breakdown_check_job(spark: SparkSession, source: str) -> DataFrame:
    return fleet_rule_breakdown_check(**_with_jobs(spark, source))


def breakdown_survival_job(spark: SparkSession, source: str) -> DataFrame:
    return breakdown_survival(**_with_jobs(spark, source))


def _with_jobs(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    tables = load_tables(spark, source, ["maintenance", "workshop_jobs"])
    return {"maintenance": tables["maintenance"], "jobs": tables["workshop_jobs"]}
