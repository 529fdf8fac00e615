"""The filters' audit and its byte scanner against plain Python over made-up texts."""

import random
import re
from itertools import permutations

import pyarrow as pa
import pytest

from gradeflow.llm import text_scan
from gradeflow.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text)
    capitals = sum("A" <= c <= "Z" for c in text)
    return len(words), len(set(words)), capitals, len(text), sum(map(text.count, "#$%&*|"))


@pytest.mark.parametrize("block", [7, 500, 1_000_000])
def test_scanner_counts_like_plain_python(monkeypatch, block):
    monkeypatch.setattr(text_scan, "BLOCK_BYTES", block)
    draw = random.Random(5)
    texts = ["".join(draw.choices("abA é#|ß\n\t\x0b\x1f\U0001f642  ", k=draw.randrange(50))) for _ in range(400)]
    long_words = ["w" * 8, "w" * 9, "w" * 17, "w" * 16 + "v", "v" * 70, "v" * 69 + "u", "é" * 40]
    texts += ["", " ", *(" ".join(draw.choices(long_words, k=40)) for _ in range(40)), "x" * 5000 + " " + "x" * 5000]
    found = []
    for data, bounds in text_scan.text_blocks(pa.array(texts)):
        measures = text_scan.scan(data, bounds)
        found += zip(*(measures[m].tolist() for m in ("words", "distinct_words", "capitals", "code_points", "symbols")))
    assert found == [plain_measures(text) for text in texts]


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(text_scan, "hash_words", lambda data, words, starts, lengths: starts.astype("u8") * 0)
    data, bounds = next(text_scan.text_blocks(pa.array(["a b a c", "a a", "c b"])))
    assert text_scan.scan(data, bounds)["distinct_words"].tolist() == [3, 1, 2]


def plain_audit(docs, labels):
    """Every order applied to every document, one after another."""
    rows = []
    for doc_id, lang, text, *_ in docs:
        words, distinct, capitals, points, symbols = plain_measures(text or "")
        repeated = doc_id is not None and any(
            other[0] is not None and other[0] < doc_id and (other[2] or "") == (text or "") for other in docs
        )
        checks = (words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * points, symbols > 0, repeated)
        rows.append((lang or "", {f for f, failed in zip("ABCDE", checks) if failed}, *labels.get(doc_id, (None, None))))
    report = {}
    for part in {row[0] for row in rows}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [row for row in rows if row[0] == part]
            for step, name in enumerate(order, 1):
                failing = [row for row in rows if row[0] == part and name in row[1]]
                removed = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                removed_by[name] += len(removed)
                report[part, "".join(order), step] = [
                    len(left),
                    len(removed),
                    len(failing) - len(removed),
                    sum(row[1] == {name} for row in failing),
                    sum(row[2] == 1 for row in removed),
                    sum(row[3] == 1 for row in removed),
                ]
        for (found, order, step), values in report.items():
            if found == part:
                values.append(removed_by[order[step - 1]])
    return report


def test_audit_equals_every_order_run_by_hand(spark):
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ab", "C"]
    texts = [" ".join(draw.choices(vocabulary[: draw.choice([40, 402])], k=draw.choice([20, 250]))) for _ in range(25)]
    texts += [None, "", texts[0] + " #", "A" * 30_000]
    docs = [(i if i % 17 else None, draw.choice(["en", "de", None, ""]), draw.choice(texts), i, "x") for i in range(150)]
    docs += docs[:20]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 150, 2)}
    documents = spark.createDataFrame(docs, "doc_id long, lang string, text string, part int, failed string")
    labelled = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r[0], r[1], r[2]): list(r[3:]) for r in audit_filters(documents.repartition(5), labelled).collect()}
    assert found == plain_audit(docs, labels)
    assert audit_filters(documents.limit(0), labelled).count() == 0
