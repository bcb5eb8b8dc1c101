"""Repeated breakdowns, united manufacturer names and graded retrieval, against reference SQL and on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from assetlens.operators.changes import history_changes
from assetlens.operators.manufacturers import manufacturer_master, spelling_counts, spelling_map
from assetlens.operators.ranking import retrieval_quality
from assetlens.operators.reliability import repair_recurrence
from assetlens.plans import equipment as E
from assetlens.plans import search as S

CASES = [("repair_recurrence", E.repair_recurrence), ("manufacturer_master", E.manufacturer_master), ("retrieval_quality", S.retrieval_quality)]


def test_orders_repeated_on_one_day_are_one_breakdown(spark):
    day = lambda d, h=9: dt.datetime(2026, 1, 1, h, tzinfo=dt.timezone.utc) + dt.timedelta(days=d)
    fix, urgent = "Corrective Repair", "Emergency Repair"
    orders = [("a", fix, "Completed", day(0)), ("a", fix, "Completed", day(0)), ("a", urgent, "Open", day(0, 23)), ("a", fix, "Open", day(30)),
              ("a", fix, "Open", day(61)), ("a", fix, "Cancelled", day(62)), ("a", "Inspection", "Open", day(63)), (None, fix, "Open", day(1)), ("z", fix, "Open", day(1))]
    inventory = [("a", "Pump", "Old", day(0)), ("a", "Pump", "New", day(9)), ("b", "Pump", "New", day(0)), ("c", None, None, day(0))]
    got = repair_recurrence(spark.createDataFrame(orders, "asset_id string, work_order_type string, status string, created_at timestamp"),
                            spark.createDataFrame(inventory, "asset_id string, equipment_type string, manufacturer string, exported_at timestamp"))
    assert {tuple(r) for r in got.collect()} == {("Pump", "New", 2, 3, 1, 30.5), (None, None, 1, 0, 0, None)}


def test_spellings_of_one_name_are_united(spark):
    names = lambda *rows: spark.createDataFrame([(n,) for n in rows], "manufacturer string")
    counts = spelling_counts(inventory=names("Acme", "ACME ", "ACME ", "Beta", None, " "), contract=names("Acme"), catalog=names("acme", "Gamma", "gamma"))
    spellings = spelling_map(counts)
    assert {(r.spelling, r.manufacturer) for r in spellings.collect()} == {
        ("Acme", "ACME "), ("ACME ", "ACME "), ("acme", "ACME "), ("Beta", "Beta"), ("Gamma", "Gamma"), ("gamma", "Gamma")}
    assert {tuple(r) for r in manufacturer_master(spellings).collect()} == {("ACME ", 3, 3, 1, 1, 2, 3), ("Beta", 1, 1, 0, 0, 0, 0), ("Gamma", 2, 0, 0, 2, 0, 0)}


def test_judged_questions_without_passages_find_nothing(spark):
    labels = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (1, "c", 0), (2, "a", 2), (3, "a", 0)], "question_id long, chunk_id string, grade int")
    top = spark.createDataFrame([(1, "c", 1), (1, "a", 2), (3, "a", 1), (9, "a", 1)], "question_id long, chunk_id string, rank int")
    got = {r.question_id: tuple(r)[1:] for r in retrieval_quality(labels, top).collect()}
    assert got[2] == (1, 0, 0.0, 0.0, 0.0) and got[3] == (0, 0, None, None, None) and set(got) == {1, 2, 3}
    assert got[1][:4] == (2, 1, 0.5, 0.5) and abs(got[1][4] - (7 / 1.5849625) / (7 + 1 / 1.5849625)) < 1e-6


def test_keys_missing_from_a_complete_export_are_deletes(spark):
    at = lambda d: dt.datetime(2026, 2, d, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([("gone", 1, at(1)), ("same", 1, at(1)), ("same", 1, at(9)), ("new", 2, at(9))], "id string, v int, at timestamp")
    from pyspark.sql import functions as F
    day = F.lit(at(5))
    assert {(r.id, r.change_type) for r in history_changes(rows, "id", "at", day, since=day).collect()} == {("gone", "delete"), ("new", "insert")}
    assert {(r.id, r.change_type) for r in history_changes(rows, "id", "at", day).collect()} == {("new", "insert")}
