"""Interactions of text filters against applying them one after another. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from civic_metrics.llm import filter_audit


def one_after_another(docs: list[tuple], labels: list[tuple]) -> Counter:
    """The audit's rows, from applying the filters in all orders to (doc_id, text, source) rows."""
    smallest: dict[str, int] = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    parts: dict[str, list] = {}
    for doc_id, text, source in docs:
        text = text or ""
        words = text.encode().split()
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": doc_id is not None and doc_id > smallest[text]}
        marks = [any(mark[place] == 1 for mark in labels if mark[0] == doc_id) for place in (1, 2)]
        parts.setdefault(source or "", []).append(({f for f in fails if fails[f]}, *marks))
    rows = []
    for part, members in parts.items():
        shapley: Counter = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone, left = [m for m in left if name in m[0]], [m for m in left if name not in m[0]]
                shapley[name] += len(gone)
                failing = sum(name in m[0] for m in members)
                rows.append((part, "".join(order), step, len(left), len(gone), failing - len(gone),
                             sum(m[0] == {name} for m in members), sum(m[1] for m in gone), sum(m[2] for m in gone), name))
        rows = [(*row[:-1], shapley[row[-1]]) if row[0] == part and isinstance(row[-1], str) else row for row in rows]
    return Counter(rows)


def test_every_order_equals_applying_the_filters(spark):
    pick = random.Random(4)
    texts = [None, "", "Few words", "é " * 300, " ".join(f"w{n}" for n in range(250)),
             " ".join(f"w{n}" for n in range(250)) + " 5%", " ".join(f"Www{n}" for n in range(250)), "same " * 250 + "#"]
    docs = [(n, pick.choice(texts), pick.choice([None, "", "x", "y", "y"])) for n in range(120)]
    docs += [(None, "Few words", "x"), (7, "Few words", "x"), (7, "Few words", "y")]
    labels = [(n, n % 2 if n % 7 else None, int(n % 5 == 0)) for n in range(0, 120, 2)] + [(4, 1, 0), (4, 0, 1)]
    found = filter_audit.audit(
        spark.createDataFrame([(*row, "clash", 1) for row in docs], "doc_id long, text string, source string, part string, mask int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert Counter(map(tuple, found.collect())) == one_after_another(docs, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_each_order_loses_a_text_once():
    for mask in range(32):
        spans = list(filter_audit.removal_intervals(mask))
        ranks = [rank for _, first, end in spans for rank in range(first, end)]
        assert sorted(ranks) == (list(range(120)) if mask else [])
