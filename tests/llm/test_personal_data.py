"""Personal data against Python's regular expressions, on data made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from civicflow.llm.personal_data import find_personal_data, running_sums

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in twice) % 10 == 0


def holds(kind: str, value: str) -> bool:
    digits = re.sub(r"\D", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def spans(text: str) -> list[tuple]:
    return [(kind, *m.span()) for kind, form in FORMS.items() for m in re.finditer(form, text, re.ASCII) if holds(kind, m.group())]


def documents() -> list[tuple]:
    draw = random.Random(4)
    alphabet = ["a", "B1", "7", "42", "4111 1111 1111 1111", "0378282246310005", "@", ".", "-", " ", "+", "+49", "(", ")", "_", "%", "é", "😀", "\n",
                "x@y.z", "10.0.0.255", "10.0.0.256", "000010.1.2.3", "+1 (555) 010-2030", "555"]
    texts = ["".join(draw.choice(alphabet) for _ in range(draw.choice([3, 10, 40, 400]))) for _ in range(400)]
    texts += [None, "", "7" * 60000, "a" * 60000, "1." * 40000, "a@b.c " * 3000, "-" * 50000 + "@", "+" * 30000, "1 " * 40000]
    return [(draw.choice([n, n, 5, None]), text, "own", 1) for n, text in enumerate(texts)]


def test_fixed_forms_equal_a_search_from_left_to_right(spark):
    rows = documents()
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string, row int")
    got = find_personal_data(frame.repartition(6)).collect()
    key = lambda r: (str(r[0]), [tuple(s) for s in r[1]])
    assert sorted(key((r.doc_id, [s for s in r.spans if s.kind != "context"])) for r in got) == sorted(
        key((i, spans(text or ""))) for i, text, _, _ in rows)
    assert find_personal_data(frame.limit(0)).count() == 0


def test_context_shows_identifiers_without_a_form(spark):
    texts = [f"Ann {n} writes: please call me at +1 (555) 010-{2000 + n} soon." for n in range(8)]
    texts += ["Tom: Please call me at 0151/5550 or later."] * 2 + ["please call me at 555 0199, thanks"]
    texts += [f"The parcel weighs {5000 + n} grams." for n in range(30)] + ["The bus weighs 10.0.0.1 tons"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    found = [[texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "context"] for r in rows]
    assert found[8:11] == [["0151/5550"], ["0151/5550"], ["555 0199"]]
    assert not any(found[:8]) and not any(found[11:])


def test_running_sums_over_parts(spark):
    frame = spark.createDataFrame([(list(range(n)),) for n in (0, 1, 256, 257, 3000)], "x array<long>")
    for row in frame.select("x", running_sums(F.col("x")).alias("y")).collect():
        assert row.y == [sum(row.x[:i + 1]) for i in range(len(row.x))]
