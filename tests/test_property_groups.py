"""Property groups against a brute-force union-find."""

from __future__ import annotations

import os
import re
from collections import Counter

import duckdb

from civic_metrics import jobs, schemas
from civic_metrics.plans.analyses import property_groups


def union_find_groups(cases):
    """``cases``: (case_id, location, x, y) of live cases -> {case_id: (property_id, size)}."""
    parent = {c[0]: c[0] for c in cases}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    first_holder = {}
    for case_id, location, x, y in cases:
        keys = []
        if location is not None:
            keys.append(("a", re.sub(r"\s+", " ", location.strip(" \t\n\r\f\v")).upper()))
        if x is not None and y is not None and not (x == 0.0 and y == 0.0):
            keys.append(("p", x, y))
        for key in keys:
            if key in first_holder:
                a, b = find(case_id), find(first_holder[key])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_holder[key] = case_id
    root = {c: find(c) for c in parent}
    size = Counter(root.values())
    return {c: (r, size[r]) for c, r in root.items()}


def test_long_chain_and_unlinked_rows(spark):
    # Made-up cases: 0..29 form one chain, alternately sharing an address and a coordinate pair.
    rows = []
    for i in range(30):
        location = f"{i // 2} chain st" if i % 2 == 0 else f"{(i - 1) // 2}  CHAIN ST "
        point = (float(100 + (i + 1) // 2), 5.0) if i > 0 else (None, None)
        rows.append((i, location, *point, 0))
    rows += [
        (100, None, 0.0, 0.0, 0),          # no address, null island point: alone
        (101, None, 0.0, 0.0, 0),          # (0, 0) never links, so also alone
        (102, "0 Chain St", None, None, 1),  # deleted: not a case of any group
        (103, "Elm", None, 7.0, 0),        # half a point does not link
        (104, "elm", 9.0, 9.0, 0),
        (105, "ELM ", 9.0, 9.0, 0),
    ]
    cases = spark.createDataFrame(
        [(cid, f"C-{cid}", loc, "d", 3, None, None, 0, deleted, x, y)
         for cid, loc, x, y, deleted in rows], schemas.CASES)
    got = {r["case_id"]: (r["property_id"], r["group_size"])
           for r in property_groups(spark, cases).collect()}
    live = [(cid, loc, x, y) for cid, loc, x, y, deleted in rows if deleted == 0]
    assert got == union_find_groups(live)
    assert got[29] == (0, 30) and got[100] == (100, 1) and got[105] == (103, 3)


def test_extract_matches_union_find(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r["case_id"]: (r["property_id"], r["group_size"])
           for r in jobs.property_groups(spark, folder).collect()}
    live = duckdb.sql(f"SELECT case_id, location, x, y FROM '{folder}/cases.parquet' "
                      "WHERE is_deleted = 0").fetchall()
    assert got == union_find_groups(live)
