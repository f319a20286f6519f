"""Benchmark passages in documents against a search of every window. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from civic_metrics.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ANY_CASE = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def every_window(text: str | None, items: list[tuple]) -> tuple[int, list[int], list[str]]:
    """Number of words, places of hit words and sorted item ids, by comparing all windows."""
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        tests = words_of(item)
        size = min(10, len(tests))
        for start in range(len(tests) - size + 1 if tests else 0):
            for place in range(len(words) - size + 1):
                if words[place:place + size] == tests[start:start + size]:
                    hit.update(range(place, place + size))
                    names.add("" if name is None else str(name))
    return len(words), sorted(hit), sorted(names)


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(8)
    vocabulary = ["Ana", "été", "two", "x1", "日本", "ÉCOLE", "no", "yes", "maybe", "it's"]
    long = [" ".join(pick.choices(vocabulary, k=40)) for _ in range(5)]
    items = [*enumerate(long), (10, "Short, test!"), (11, "short"), (12, None), (13, " .,- "), (3, long[0]), (None, "née ok")]
    docs = [None, "", " \n", long[0], long[1].upper().replace(" ", " -- \n"), "so " + " ".join(long[2].split()[5:14]),
            "so " + " ".join(long[2].split()[5:15]) + " so", "A short—test. SHORT", "shorts née OK", "xshort test", "short test" * 3,
            *(" ".join(pick.choices(vocabulary, k=30) + long[n % 5].split()[n % 9:n % 9 + 25] + ["end"]) for n in range(20))]
    docs = [*enumerate(docs), (None, "short"), (3, "short")]
    return docs, items


@pytest.mark.parametrize("test_bytes", [1 << 20, 300])  # one automaton, and several in turn
def test_passages_equal_a_search_of_every_window(spark, tables, test_bytes):
    docs, items = tables
    found = contamination.find_items(
        spark.createDataFrame([(n, t, "clash") for n, t in docs], "doc_id long, text string, items string").coalesce(1),
        spark.createDataFrame(items, "item_id long, text string"), test_bytes=test_bytes).collect()
    assert len(found) == len(docs)
    for row, (doc_id, text) in zip(found, docs, strict=True):
        n_words, hit, names = every_window(text, items)
        assert (row["doc_id"], row["n_words"], row["items"]) == (doc_id, n_words, names)
        places = [match.span() for match in ANY_CASE.finditer(text or "")]
        covered = [place for place, (start, stop) in enumerate(places)
                   for passage in row["passages"] if passage["start"] <= start and stop <= passage["stop"]]
        assert covered == hit and sum(p["words"] for p in row["passages"]) == len(hit)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination.find_items(docs, none).collect()] == [(1, 2, [], [])]
    assert contamination.find_items(docs.limit(0), none).count() == 0
