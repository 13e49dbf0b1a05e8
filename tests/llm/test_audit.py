"""The filter audit against filters applied one after another in plain Python; all texts are made up."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations
from math import factorial

import pytest

from innledger.llm.audit import audit_filters, failing_documents, shapley_weights


def one_after_another(documents):
    """documents: (part, failed filters, good, toxic). Results by part, order and step."""
    steps, worth = {}, Counter()
    for part in {d[0] for d in documents}:
        rows = [d for d in documents if d[0] == part]
        for order in permutations("ABCDE"):
            left, gone = rows, []
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                redundant = sum(f in d[1] for d in gone)
                left, gone = [d for d in left if f not in d[1]], gone + removed
                alone = sum(d[1] == {f} for d in rows)
                steps[part, "".join(order), step] = (
                    len(left), len(removed), redundant, alone, sum(d[2] for d in removed), sum(d[3] for d in removed),
                )
                worth[part, f] += len(removed)
    return {k: (*v, worth[k[0], k[1][k[2] - 1]]) for k, v in steps.items()}


def results(found):
    rows = found.collect()
    assert len({tuple(r[:3]) for r in rows}) == len(rows)
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


def test_audit_equals_filters_applied_in_turn(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["ab", "Cd", "x#", "é"] + [f"w{i}" for i in range(k)]) for _ in range(rng.choice([3, 199, 200, 260])))
             for k in (0, 90, 900) for _ in range(12)]
    texts += [*texts[:10], None, "", None, " \n", "ABC " * 30_000]
    rows = [(i, t, rng.choice(["s", "t", None, ""])) for i, t in enumerate(texts)]
    rows += [rows[0], rows[40], (None, texts[3], "s"), (None, "seen once", "s")]
    marks = {i: (rng.random() < 0.5, rng.random() < 0.3) for i in range(0, len(texts), 2)}
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, source string, part string, n int")
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in marks.items()] + [(None, 1, 1), (0, None, 0)], "doc_id bigint, quality int, toxic int")
    firsts = defaultdict(lambda: float("inf"))
    for i, text, _ in rows:
        if i is not None:
            firsts[text or ""] = min(firsts[text or ""], i)
    expected = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": firsts[text] < (float("inf") if i is None else i),
        }
        expected.append((source or "", {f for f, x in fails.items() if x}, *marks.get(i, (False, False))))
    assert results(audit_filters(failing_documents(docs, labels))) == one_after_another(expected)


def test_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert audit_filters(failing_documents(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int"))).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_least_squares_gives_shapley_values(n):
    """The mean gain over all orders, for values that are no sum of single ones."""
    rng = random.Random(n)
    value = [0] + [rng.randint(0, 99) for _ in range((1 << n) - 1)]
    for i, weights in enumerate(shapley_weights(n)):
        gains = 0
        for order in permutations(range(n)):
            before = sum(1 << k for k in order[: order.index(i)])
            gains += value[before | 1 << i] - value[before]
        assert sum(w * v for w, v in zip(weights, value)) == Fraction(gains, factorial(n))
