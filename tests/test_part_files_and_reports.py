"""Tables stored as part files, strict decoding, and reports over redelivered or renewed rows."""

from __future__ import annotations

import datetime as dt

from assetlens.functions.json import is_one_object
from assetlens.operators.assets import warranty_contract_gaps
from assetlens.operators.cost import late_usage_restatements
from assetlens.sources.tables import FACILITIES, stream_table
from assetlens.streaming.ingest import drain, ingest_table


def test_stream_reads_part_files_and_later_ones(spark, sf_dir, tmp_path):
    facilities = spark.read.parquet(f"{sf_dir}/facilities.parquet")
    folder, target = f"{tmp_path}/facilities.parquet", f"{tmp_path}/bronze"
    facilities.repartition(3).write.parquet(folder)
    for total in (facilities.count(), facilities.count() + 1):
        drain(ingest_table(stream_table(spark, str(tmp_path), "facilities"), target, f"{tmp_path}/checkpoint"))
        assert spark.read.parquet(target).count() == total
        facilities.limit(1).write.mode("append").parquet(folder)


def test_only_a_whole_text_is_one_object(spark):
    texts = {'{"a": 1}': True, ' {"a": [1, 2]} ': True, '{"a": 1}] trailing': False, '{"a": 1}, 5] x': False,
             '{"a": 1} {"b": 2}': False, "[1]": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_one_object("t").alias("one")).collect()
    assert {r.t: r.one for r in rows} == texts


def test_renewed_warranty_is_no_gap(spark):
    row = lambda asset, ends, exported: (asset, "M", "Pump", "F1", dt.date(ends, 1, 1), dt.datetime(2026, 1, exported))
    inventory = spark.createDataFrame([row("A", 2025, 1), row("A", 2030, 2), row("B", 2025, 1)],
                                      "asset_id string, manufacturer string, equipment_type string, facility_id string, "
                                      "warranty_expiration date, exported_at timestamp")
    facilities = spark.createDataFrame([("F1", "Site") + (None,) * 8], FACILITIES)
    contracts = spark.createDataFrame([], "manufacturer string, contract_status string")
    assert [r.asset_id for r in warranty_contract_gaps(inventory, facilities, contracts, "2026-02-17").collect()] == ["B"]


def test_only_days_that_grew_are_restated(spark):
    late = lambda day, n: (dt.date(2026, 1, day), dt.date(2026, 1, day + 9), n, "p")
    usage = spark.createDataFrame([late(1, 5), late(1, -2), late(2, 1), late(2, -4)], "usage_date date, ingestion_date date, n int, pid string")
    usage = usage.selectExpr("*", "cast(n as decimal(18,4)) as usage_quantity", "named_struct('dlt_pipeline_id', pid) as usage_metadata")
    assert [(r.usage_date.day, float(r.late_dbus)) for r in late_usage_restatements(usage).collect()] == [(1, 3.0)]
