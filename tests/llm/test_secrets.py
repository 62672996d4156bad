"""Secrets against a plain search with Python's own patterns and counts."""

from __future__ import annotations

import math
import random
import re
import string
import time
from collections import Counter

from tablewash.llm.secrets import ACCESS, ALLOWED, ALLOWED_PART, ASSIGN, CANDIDATE, ENTROPY_LIMITS, HEX, WINDOW, find_secrets

SCHEMA = "doc_id long, text string, known string, _x int"


def entropy(part: str) -> float:
    return -sum(n / len(part) * math.log2(n / len(part)) for n in Counter(part).values())


def plain_secrets(text: str) -> tuple[list, list]:
    """Known and random spans, as (start, kind, end)."""
    known = []
    for kind, pattern in (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX)):
        for m in re.finditer(pattern, text):
            if kind != "assign" or len(m[2]) >= 6:
                known.append((m.start(), kind, m.end()))
    odd = []
    for m in re.finditer(CANDIDATE, text):
        rest = re.sub(ALLOWED_PART, "", m[0])
        limit = next(bits for pattern, bits in ENTROPY_LIMITS if re.search(pattern, rest))
        peak = max((entropy(rest[i : i + WINDOW]) for i in range(len(rest) - WINDOW + 1)), default=0.0)
        if peak >= limit and not re.search(ALLOWED, m[0]) and not any(s <= m.start() and e >= m.end() for s, _, e in known):
            odd.append((m.start(), "entropy", m.end()))
    order = ["assign", "access", "hex"]
    return sorted(known, key=lambda s: (s[0], order.index(s[1]))), odd


def made_up_texts(count: int) -> list[str]:
    """Texts with credentials made up for the test, none of them real."""
    pick = random.Random(3)
    draw = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    makers = [
        lambda: f"{pick.choice(['password', 'API_KEY', 'token', 'Secret'])}{pick.choice([' = ', ': ', '=', chr(34) + ': ' + chr(34)])}{draw(string.ascii_letters, pick.randrange(3, 12))}",
        lambda: "AKIA" + draw(string.ascii_uppercase + string.digits, pick.randrange(10, 22)),
        lambda: draw("0123456789abcdef", pick.randrange(15, 45)),
        lambda: draw(string.ascii_letters + string.digits, pick.randrange(15, 60)),
        lambda: draw(string.ascii_letters + string.digits + "+/_=-", pick.randrange(15, 60)),
        lambda: draw(string.ascii_letters, pick.randrange(15, 40)),
        lambda: draw("abc123", 30),
        lambda: f"example_{draw(string.ascii_letters + string.digits, 32)}",
        lambda: pick.choice(["plain words", "Überraschung é\n", "usr/share/doc/some-file", "name_2024", "electroencephalographically"]),
    ]
    return [pick.choice([" ", "\n", ", "]).join(pick.choice(makers)() for _ in range(pick.randrange(8))) for _ in range(count)]


def test_all_spans_equal_a_plain_search(spark):
    texts = made_up_texts(300) + [None, ""]
    rows = find_secrets(spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    spans = lambda found: [(s["start"], s["kind"], s["end"]) for s in found]
    got = {r["doc_id"]: (spans(r["known"]), spans(r["random"])) for r in rows}
    assert got == {i: plain_secrets(t or "") for i, t in enumerate(texts)}
    assert sum(len(odd) for _, odd in got.values()) > 100 and rows[0]["_x"] == 1


def test_long_random_strings_take_time_in_proportion(spark):
    pick = random.Random(1)
    image = "".join(pick.choice(string.ascii_letters + string.digits + "+/") for _ in range(100_000))
    docs = spark.createDataFrame([(1, f"an image: {image}", None, 1)], SCHEMA)
    start = time.monotonic()
    (row,) = find_secrets(docs).collect()
    assert [(s["start"], s["end"]) for s in row["random"]] == [(10, 100_010)] and time.monotonic() - start < 60
