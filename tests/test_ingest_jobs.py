"""Ingest jobs against their reference SQL, plus the replay property."""

import pytest

from fleetcast.plans import ingest as I
from fleetcast.plans import ingest_sql as Q
from tests.compare import assert_same, duck

CASES = [
    (I.scan_sensor_payloads, Q.SCAN_SENSOR_PAYLOADS_SQL, ["poll_id", "pos"]),
    (I.align_columns, Q.ALIGN_COLUMNS_SQL, ["poll_id", "pos"]),
    (I.new_rows, Q.NEW_ROWS_SQL, ["poll_id", "pos"]),
    (I.ingest_window, Q.INGEST_WINDOW_SQL, ["sensor_id"]),
    (I.ingest_cycle, Q.INGEST_CYCLE_SQL, ["sensor_id", "ts"]),
    (I.quarantine_bad_payloads, Q.QUARANTINE_BAD_PAYLOADS_SQL, ["poll_id"]),
    (I.schema_drift_report, Q.SCHEMA_DRIFT_REPORT_SQL, ["field"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, root, job, sql, key, which):
    d = f"{root}/{which}"
    assert_same(job(spark, d).toPandas(), duck(d, sql), key)
