"""Private data against a plain search, on texts made to be slow, and by what names it."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from casavista.llm import private_data, queries

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def _plain_search(text: str) -> list[tuple[int, int, str, int]]:
    return sorted((m.start(), i, kind, m.end()) for i, (kind, pattern) in enumerate(BASE.items())
                  for m in re.finditer(pattern, text) if _passes(kind, m[0]))


@pytest.fixture(scope="module")
def judge(spark):
    return private_data.train_judge(spark)


def test_query_digests_are_those_of_a_plain_search(spark, tmp_path):
    # Made-up numbers and addresses, with overlaps and near misses.
    texts = ["é a.b@c.de x@y.z.example, a@b@c.org", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 010.0.0.1", None, "",
             "4111 1111 1111 1111 4111-1111-1111-1112", "+1 (212) 555-0100 +44 20 7946 0958. +1", "x" * 50,
             " ".join(f"u{i}@host.example {i}.0.0.1 4111111111111111" for i in range(1500))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.private_spans(spark, str(tmp_path)).collect():
        spans = _plain_search(texts[r.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == kind for s in spans) for kind in BASE]


@pytest.mark.parametrize("text,spans", [
    ("a@b" + ".c" * 10_000, 1), (" ".join(str(10**15 + 7919 * i) for i in range(50_000)), 0), ("a@" * 50_000, 0),
    ("1." * 50_000, None), ("+1 " * 50_000, 0), ("key: " * 50_000, 0), ("a1-" * 50_000, None)],
    ids=["labels", "numbers", "signs", "dots", "pluses", "names", "dashes"])
def test_texts_made_to_be_slow_end(spark, judge, text, spans):
    found = private_data.redact(private_data.find_private_data(spark.createDataFrame([(text,)], "text string"), judge=judge))
    checked = found.select(F.size("checked")).first()[0]
    assert spans is None or checked == spans


def test_short_secrets_are_found_where_they_are_named(spark, judge):
    private = ["password: correct-horse-battery", "the secret = 'k3y9Qz7p'", "token: q8Zr4Lw0x"]
    harmless = ["password: required", "token: string", "the secret: unknown", "key: default", "password=getpass(x)"]
    docs = spark.createDataFrame(list(enumerate(private + harmless)), "doc_id long, text string")
    assert {r.doc_id for r in private_data.find_private_data(docs, judge=judge).collect() if r.spans} == {0, 1, 2}


def test_signs_rule_out_no_span(spark, judge, monkeypatch):
    # Made-up spans of the least size that counts, with the digit or the name at either end.
    texts = ["a@b.c", "0.0.0.0", "1.2.3.4.5", "00000000000000", "0 0-0 0 0 0 0 0 0 0 0 0 0 0", "+1234567890", "+1 (2) 3.4-567890",
             "1" + "qZxKvWpLrTgHbNm", "qZxKvWpLrTgHbNm" + "1", "qZxKvWp1LrTgHbNm", "qZxKvWpL1rTgHbNm", "(212) 55-0100",
             "212.555.0100", "Key:k3y9Qz", "PASSWORD' = 'k3y9Qz7p", "token=\"k3y9Qz7p", None, "", "é", "key", "1.2.3", "@+"]
    docs = spark.createDataFrame([(f"{a}{text}{b}" if text else text,) for text in texts
                                  for a, b in (("", ""), ("é ", " é"), ("the key ", ","), ("pwd: ", "\n"))], "text string")

    def found() -> list:
        proposed = [private_data._matches(F.coalesce("text", F.lit("")), kind).alias(kind) for kind in private_data.PROPOSED]
        return private_data.find_private_data(docs, judge=judge).select("checked", "spans", *proposed).collect()

    quick = found()
    monkeypatch.setattr(private_data, "SIGNS", dict.fromkeys(private_data.KINDS, ""))
    assert found() == quick
    assert {s.kind for r in quick for s in r.checked} == set(private_data.CHECKED)
    assert all(any(r[kind] for r in quick) for kind in private_data.PROPOSED)
