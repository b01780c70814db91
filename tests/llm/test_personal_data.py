"""Personal data: anchors and parsers against plain searches over whole texts."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from carelens.llm.personal_data import find
from carelens.llm.queries import personal_data_spans
from carelens.llm.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def expected(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            passes = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if passes[kind]:
                found.append((m.start(), list(PATTERNS).index(kind), m.end()))
    return [(list(PATTERNS)[k], a, b) for a, k, b in sorted(found)]


def numbers(text: str) -> list[tuple[str, int, int]]:
    return [s for s in find(text) if s[0] in PATTERNS]


def test_random_texts():
    rng = random.Random(4)
    # Invented fragments; the card numbers are test numbers that no bank gives out.
    parts = ["4111111111111111", "4111 1111-1111 1111", "1.2.3.4", "300.1.1.1", "12.34", "+1 (202) 555-0143", "a.b@c.de", "@", ".", "-", " ", "+", "é", "x", "0", "25", "host-1.org", "user 12345", "\n"]
    seen = set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert numbers(text) == expected(text), text
        seen |= {s[0] for s in numbers(text)}
    assert seen == set(PATTERNS)


def test_addresses_and_accounts():
    # Identifiers and addresses made up for the test.
    text = 'see https://example.org/a?b=1. Account no. 1234 5678 x, IBAN: DE89 3704 0044 0532 0130 00 and token = "9f1c22ab77"'
    assert [(k, text[a:b]) for k, a, b in find(text)] == [
        ("address", "https://example.org/a?b=1"),
        ("account", "1234 5678"),
        ("account", "DE89 3704 0044 0532 0130 00"),
        ("account", "9f1c22ab77"),
    ]
    assert find("the account of 1850 was closed; http:// and http://localhost, users 12, tokens 1234") == []
    assert find("account 4111111111111111") == [("card", 8, 24)]


def test_long_and_empty_texts():
    assert find(None) == find("") == []
    assert find("1" * 300_000) == find("@" * 300_000) == find("+1" + " " * 300_000) == []
    assert find("a" * 300_000 + "@b.cd") == [("email", 0, 300_005)]


def test_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in read_table(spark, tables, "documents").collect()}
    rows = personal_data_spans(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        wanted = expected(texts[r.doc_id])
        listed = [":".join(map(str, s)) for s in wanted]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in wanted) for k in PATTERNS]
        assert r.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))
