"""The filter audit against filters applied one after the other, on made-up documents."""

import random
from itertools import permutations

from starlens.llm.filter_audit import filter_interactions

SCHEMA = "doc_id long, text string, source string, mask int, part string, good int"


def _documents():
    rng = random.Random(5)
    texts = [None, "", " \t", "É" * 30 + " A", "one two"]
    for _ in range(60):
        words = [rng.choice("abcdefgh") * rng.randint(1, rng.choice([1, 9])) for _ in range(rng.choice([5, 60]))]
        texts.append(rng.choice([" ", "\n", "\xa0 "]).join(w.upper() if rng.random() < 0.1 else w for w in words) + rng.choice(["", "", " |"]))
    rows = [(i, rng.choice(texts), rng.choice([None, "", "a", "b"]), 1, "x", 1) for i in range(150)]
    return rows + rows[:3] + [(0, "other text", "a", 1, "x", 1), (None, "one two", "b", 1, "x", 1), (None, None, "b", 1, "x", 1)]


def _failures(text: str, doc_id, first: dict) -> set:
    words = [w for w in "".join(" " if c in "\t\n\v\f\r " else c for c in text).split(" ") if w]
    return {name for name, fails in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": doc_id is not None and doc_id > first[text]}.items() if fails}


def test_every_order_matches_filters_applied_in_turn(spark):
    rows, good, toxic = _documents(), set(range(0, 150, 3)), set(range(0, 150, 7))
    first: dict = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed = [(source or "", doc_id, _failures(text or "", doc_id, first)) for doc_id, text, source, *_ in rows]
    expected, share = {}, {}
    for part in {p for p, *_ in failed}:
        mine = [(i, f) for p, i, f in failed if p == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [(i, f) for i, f in left if name in f], [(i, f) for i, f in left if name not in f]
                share[part, name] = share.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(0, 150)], "doc_id long, quality int, toxic int")
    found = filter_interactions(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == share[r.part, r.filter_order[r.step - 1]]


def test_an_empty_table_gives_an_empty_result(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(spark.createDataFrame([], SCHEMA), labels).isEmpty()
