"""The published records add up to the published values."""

from __future__ import annotations

import os

import pytest

from civic_metrics import jobs


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_records_add_up_to_the_measures(spark, data_dir, tmp_path, extract):
    spark.conf.set("civic_metrics.output.dir", str(tmp_path / "out"))
    folder = os.path.join(data_dir, extract)
    rows = jobs.publish_measure_records(spark, folder).collect()
    assert len({(r["index"], r["source"], r["record_id"]) for r in rows}) == len(rows)
    amounts: dict[tuple, list] = {}
    for r in rows:
        amounts.setdefault((r["index"], r["yearqtr"]), []).append(r["amount"])
    published = {(r["index"], r["yearqtr"]): r for r in jobs._measure_rows(spark, folder, None, None).collect()}
    assert set(amounts) == set(published)
    for (index, quarter), found in amounts.items():
        row, known = published[index, quarter], [amount for amount in found if amount is not None]
        if row["count"] is not None:
            assert row["count"] == len(found)
        if index in ("6-4", "6-5") and len(known) < len(found):
            assert row["value"] is None
        elif index in ("6-1", "19-1"):
            assert row["value"] == pytest.approx(sum(found) / len(found), abs=0.0500001 if index == "19-1" else 1e-9)
        else:
            assert row["value"] == sum(known)
