"""Per-file counters and change sets against a brute-force file-by-file replay."""

import collections

import pytest
from pyspark.sql import functions as F

from tripflow.contracts import CONTRACTS
from tripflow.plans import incremental, layers


def _replay(checked, contract):
    """Apply files one by one in Python: the sequential definition of the counters."""
    key = list(contract.key)
    month_of = (
        (lambda r: (r["year"], r["month"]))
        if contract.partition_columns
        else (lambda r: (r[contract.timestamp.target].year, r[contract.timestamp.target].month))
        if contract.timestamp
        else (lambda r: None)
    )
    rows = checked.select(*key, "source_file", "failed_rules", *([contract.timestamp.target] if contract.timestamp else []),
                          *contract.partition_columns).collect()
    by_file = collections.defaultdict(list)
    for r in rows:
        by_file[r["source_file"]].append(r)
    stored, counters, months = set(), {}, set()
    for f in sorted(by_file):
        rs = by_file[f]
        valid = [r for r in rs if not r["failed_rules"]]
        keys = {tuple(r[k] for k in key) for r in valid}
        new = keys - stored
        old = keys & stored
        dup = len(valid) - len(keys) + (len(old) if not contract.update_existing else 0)
        upd = len(old) if contract.update_existing else 0
        counters[f] = (len(rs), len(rs) - len(valid), dup, len(new), upd)
        touched = new if not contract.update_existing else keys
        for r in valid:
            if tuple(r[k] for k in key) in touched and month_of(r) is not None:
                months.add((f, *month_of(r)))
        stored |= keys
    return counters, months


@pytest.mark.parametrize("name", ["taxi_zones", "weather", "air_quality", "taxi_trips"])
def test_counters_match_sequential_replay(spark, sf0001, name):
    contract = CONTRACTS[name]
    chk = incremental.all_checked(spark, sf0001)[name]
    expected, months = _replay(chk, contract)
    got = {
        r.source_file: (r.processed_records, r.rejected_records, r.duplicate_records, r.inserted_records, r.updated_records)
        for r in incremental.batch_counters_of(chk, contract).collect()
    }
    assert got == expected
    for p, rej, dup, ins, upd in got.values():
        assert p == rej + dup + ins + upd
    if contract.timestamp or contract.partition_columns:
        got_months = {(r.source_file, r.year, r.month) for r in incremental.affected_months_of(chk, contract).collect()}
        assert got_months == months


def test_late_arrivals_brute_force(spark, sf0001):
    chk = layers.checked_trips(spark, sf0001)
    rows = chk.where(F.size("failed_rules") == 0).select("source_file", "tpep_pickup_datetime").collect()
    files = sorted({r[0] for r in rows})
    expected, mark = {}, None
    for f in files:
        ps = [r[1] for r in rows if r[0] == f]
        late = [p for p in ps if mark is not None and p <= mark]
        expected[f] = (len(ps), len(late), min(late) if late else None)
        m = max(ps)
        mark = m if mark is None else max(mark, m)
    got = {r.source_file: (r.valid_rows, r.late_rows, r.earliest_late_pickup) for r in incremental.late_arrivals_of(chk).collect()}
    assert got == expected


def test_pending_files_ignore_unknown_ledger_paths(spark, sf001):
    pending = incremental.pending_landing_files(spark, sf001).collect()
    ledger = spark.read.parquet(f"{sf001}/ingest_ledger.parquet").collect()
    done = {(r.dataset_name, r.file_path) for r in ledger}
    assert all((r.dataset_name, r.source_file) not in done for r in pending)
    assert all(r.delivered_rows > 0 for r in pending)


def test_unseen_and_resume_relation(spark, sf001):
    unseen = incremental.unseen_trip_records(spark, sf001)
    resume = incremental.resume_trip_ingest_rows(spark, sf001)
    assert resume.count() == unseen.select("_record_id").distinct().count()
    high = incremental.new_trips_past_high_water(spark, sf001)
    assert high.count() <= incremental.trip_resume_inputs(spark, sf001)[1].count()
