"""Positions of matches against Python's own search; the texts are made up for the test."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from assetlens.llm.personal_data import find_personal_data
from assetlens.llm.spans import matches


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 1500])
def test_matches_have_their_places(spark, count):
    rng = random.Random(count)
    text = "é" + "".join(rng.choice(["a", "é ", "-"]) * rng.randrange(4) + f"k{i}=" + "v" * rng.randrange(1, 5) + ";" for i in range(count))
    rows = spark.createDataFrame([(text,), (None,)], "text string").select(matches(F.col("text"), r"k[0-9]+=(v+)", 1).alias("m")).collect()
    assert [tuple(m) for m in rows[0].m] == [(m.start(), m.end(), m[0], m[1]) for m in re.finditer(r"k[0-9]+=(v+)", text)]
    assert not rows[1].m


def test_a_text_with_very_many_numbers_takes_seconds(spark):
    text = ",".join(str(1_000_000 + i) for i in range(100_000)) + " mail a.b@c.example"
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    rows = find_personal_data(table).collect()
    assert len(rows[0].base) == 1 and time.monotonic() - start < 120
