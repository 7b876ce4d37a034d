import pytest

from conftest import assert_same_rows, sf_dir
from fleetlens.plans import maintenance as mt
from fleetlens.plans.reference_sql import reference_sql

JOBS = {
    "vehicle_latest_snapshot": mt.vehicle_latest_snapshot_job,
    "fleet_health_rule": mt.fleet_health_rule_job,
    "service_priority": mt.service_priority_job,
    "spare_part_stock_status": mt.spare_part_stock_status_job,
    "kir_certificate_status": mt.kir_certificate_status_job,
    "sparepart_kir_alerts": mt.sparepart_kir_alerts_job,
    "fleet_status_rule_agreement": mt.fleet_status_rule_agreement_job,
    "fleet_alert_digest": mt.fleet_alert_digest_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    src = sf_dir(scale)
    df = JOBS[name](spark, src)
    cols = [c for c in df.columns if not (name == "vehicle_latest_snapshot" and c == "date")]
    assert_same_rows(df, reference_sql(name), src, columns=cols)


def test_rule_examples(spark):
    # Made-up inspection records for the test.
    df = spark.createDataFrame(
        [(95.0, 5, None, 30), (90.3, 5, "Catatan Ringan", 30), (80.0, 10, " Lulus", 30),
         (80.0, 10, "LULUS", 30), (80.0, 10, "lulus", 5), (float("nan"), 10, "lulus", 30)],
        "health_score double, risk_score long, inspection_result string, days_to_service long",
    )
    got = [r[0] for r in df.select(mt.roadworthiness_rule()).collect()]
    assert got == ["Tidak Layak Jalan", "Tidak Layak Jalan", "Tidak Layak Jalan", "Siap Jalan",
                   "Butuh Servis", "Siap Jalan"]


def test_kir_examples(spark):
    # Made-up certificate states for the test.
    df = spark.createDataFrame(
        [("AKTIF", 0), ("AKTIF", 30), ("AKTIF", 31), ("Segera Habis", 26), (None, 100)],
        "kir_status string, days_to_kir_expiry long",
    )
    got = [r[0] for r in df.select(mt.kir_alert_level()).collect()]
    assert got == ["Expired/Invalid", "Due <= 30 Days", "OK", "Expired/Invalid", "Expired/Invalid"]


def test_stock_detail_example(spark):
    # Made-up stock readings of one part for the test.
    df = spark.createDataFrame(
        [("P1", "Part", "Rem", 0, 10, 30, "Critical"), ("P1", "Part", "Rem", 46, 10, 30, "critical"),
         ("P1", "Part", "Rem", 24, 10, 30, "Aman"), ("P1", "Part", "Rem", 23, 10, 30, "Aman")],
        "spare_part_id string, spare_part_name string, spare_part_category string, stock_qty long, "
        "min_stock long, reorder_point long, reorder_status string",
    )
    row = mt.spare_part_stock_status(df).collect()[0]
    assert row.alert_detail == "Stock min 0; avg stock 23.2; reorder point 30.0"
    assert row.critical_records == 2 and row.reorder_status == "Aman" and row.alert_level == "Critical"


def test_kir_expiry_text_parsing(spark):
    import datetime as dt

    # Made-up certificate expiry texts.
    df = spark.createDataFrame([(" 2025-07-03 ",), ("18/04/2026",), ("-",), ("",), (None,), ("31/02/2026",)],
                               "kir_expiry_date string")
    got = [r[0] for r in df.select(mt.kir_expiry_day()).collect()]
    assert got == [dt.date(2025, 7, 3), dt.date(2026, 4, 18), None, None, None, None]
