"""Declared schemas of the input tables, and the validation rules of the three that the reports read.

The tables are read with these schemas rather than inferred ones, so a
changed upstream export fails loudly instead of silently shifting types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

TRIPS = T.StructType(
    [
        T.StructField("operational_id", _L, False),
        T.StructField("date", T.DateType()),
        T.StructField("route_id", _S),
        T.StructField("route_name", _S),
        T.StructField("departure_slot", _S),
        T.StructField("fleet_id", _S),
        T.StructField("capacity_seats", _L),
        T.StructField("tickets_sold", _L),
        T.StructField("occupancy_rate", _D),
        T.StructField("current_frequency", _L),
        T.StructField("recommended_frequency", _L),
        T.StructField("distance_km", _L),
        T.StructField("demand_index", _D),
        T.StructField("delay_minutes", _L),
        T.StructField("delay_reason", _S),
        T.StructField("bus_class", _S),
        T.StructField("season_period", _S),
        T.StructField("day_name", _S),
        T.StructField("complaint_category", _S),
        T.StructField("feedback_text_clean", _S),
        T.StructField("passenger_rating", _L),
        T.StructField("recorded_at", T.TimestampType(), False),
    ]
)

MAINTENANCE = T.StructType(
    [
        T.StructField("maintenance_id", _L, False),
        T.StructField("date", T.TimestampType()),
        T.StructField("fleet_id", _S),
        T.StructField("fleet_type", _S),
        T.StructField("bus_class", _S),
        T.StructField("km_since_service", _L),
        T.StructField("days_to_service", _L),
        T.StructField("engine_score", _L),
        T.StructField("brake_score", _L),
        T.StructField("tire_score", _L),
        T.StructField("ac_score", _L),
        T.StructField("electrical_score", _L),
        T.StructField("health_score", _D),
        T.StructField("risk_score", _L),
        T.StructField("fleet_status", _S),
        T.StructField("maintenance_priority", _S),
        T.StructField("inspection_result", _S),
        T.StructField("downtime_hours", _D),
        T.StructField("recurring_issue", _S),
        T.StructField("spare_part_id", _S),
        T.StructField("spare_part_name", _S),
        T.StructField("spare_part_category", _S),
        T.StructField("stock_qty", _L),
        T.StructField("min_stock", _L),
        T.StructField("reorder_point", _L),
        T.StructField("reorder_status", _S),
        T.StructField("days_to_kir_expiry", _L),
        T.StructField("kir_expiry_date", _S),
        T.StructField("kir_status", _S),
        T.StructField("action_recommendation", _S),
    ]
)

FINANCE = T.StructType(
    [
        T.StructField("finance_id", _L, False),
        T.StructField("date", _S),
        T.StructField("route_id", _S),
        T.StructField("route_name", _S),
        T.StructField("sales_channel", _S),
        T.StructField("tickets_sold", _L),
        T.StructField("net_revenue", _L),
        T.StructField("settlement_amount", _L),
        T.StructField("settlement_diff", _L),
        T.StructField("settlement_status", _S),
        T.StructField("total_operational_cost", _L),
        T.StructField("net_profit", _L),
        T.StructField("profit_margin", _D),
        T.StructField("break_even_load_factor", _D),
        T.StructField("budget_category", _S),
        T.StructField("budget_amount", _L),
        T.StructField("actual_amount", _L),
        T.StructField("variance_amount", _L),
        T.StructField("budget_usage_pct", _D),
        T.StructField("budget_status", _S),
    ]
)

DEPARTURES = T.StructType(
    [
        T.StructField("operational_id", _L, False),
        T.StructField("scheduled_departure", T.TimestampType()),
        T.StructField("actual_departure", T.TimestampType()),
    ]
)

PART_MOVES = T.StructType(
    [
        T.StructField("move_id", _L, False),
        T.StructField("moved_at", T.TimestampType()),
        T.StructField("spare_part_id", _S),
        T.StructField("move_type", _S),
        T.StructField("quantity", _L),
    ]
)

WORKSHOP_JOBS = T.StructType(
    [
        T.StructField("job_id", _L, False),
        T.StructField("fleet_id", _S),
        T.StructField("job_type", _S),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "trips": TRIPS,
    "maintenance": MAINTENANCE,
    "finance": FINANCE,
    "departures": DEPARTURES,
    "part_moves": PART_MOVES,
    "workshop_jobs": WORKSHOP_JOBS,
}

# Key column of each table (the record id).
ID_COLUMNS = {"trips": "operational_id", "maintenance": "maintenance_id", "finance": "finance_id"}

# Columns that are read but not required by input validation, per table.
OPTIONAL_COLUMNS = {
    "trips": {
        "capacity_seats", "current_frequency", "distance_km", "demand_index", "delay_reason",
        "bus_class", "season_period", "day_name", "passenger_rating", "recorded_at",
    },
    "maintenance": {
        "engine_score", "brake_score", "tire_score", "ac_score", "electrical_score",
        "fleet_type", "bus_class", "spare_part_category", "kir_expiry_date", "action_recommendation",
    },
    "finance": {"break_even_load_factor"},
}


def required_columns(table: str) -> list[str]:
    """Columns a table must carry to pass validation, in schema order."""
    return [f.name for f in SCHEMAS[table].fields if f.name not in OPTIONAL_COLUMNS[table]]
