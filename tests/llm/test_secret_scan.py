"""Secrets and credentials in small made-up texts; every key, name and address below is invented for the tests."""

from __future__ import annotations

import hashlib

from wayfarer.llm import secret_scan

ACCESS, HEX = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2
RANDOM = "aB3" * 13 + "x"


def found(text: str, **options) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for start, end, kind in secret_scan.link_parts(text, **options)[0]]


def test_certain_secrets_are_reported_alone():
    text = f"é Api_Key: \"{HEX}\" then {ACCESS}\nSECRET=abc tokens: TOKEN = abcdef, AKIA12"
    assert found(text) == [("assign", f'Api_Key: "{HEX}'), ("hex", HEX), ("access", ACCESS), ("assign", "TOKEN = abcdef")]


def test_a_failing_match_uses_up_its_characters():
    assert found("token: token: abcdefgh") == []
    assert found("paſsword: abcdefgh") == []  # a long s is no s


def test_weak_parts_need_each_other():
    whole = "host = db.example.com\nuser = example\npwd = hunter22\n"
    parts = [("endpoint", "host = db.example.com"), ("identifier", "user = example"), ("key", "pwd = hunter22")]
    assert found(whole) == parts
    for line in whole.splitlines():
        assert found(line) == []
    assert found("user = example and pwd = hunter22") == parts[1:]
    assert found("host = db.example.com pwd = hunter22") == []
    assert found(whole.replace("\n", "\n \n")) == []
    assert found("user = example" + " " * 301 + "pwd = hunter22") == []
    assert found("user = example" + " " * 301 + "pwd = hunter22", reach=301) == parts[1:]


def test_random_strings_count_beside_an_access_id():
    assert found(f"{ACCESS} {RANDOM}") == [("access", ACCESS), ("key", RANDOM)]
    assert found(f"{ACCESS} {'z' * 40}") == [("access", ACCESS)]
    assert found(f"{ACCESS} {RANDOM}y") == [("access", ACCESS)]


def test_each_secret_joins_its_nearest_identifier():
    text = "user=first pwd=secret11 https://one.example/a\n\nuser=second pwd=secret22"
    got = [[p and text[p[0] : p[1]] for p in credential] for credential in secret_scan.link_parts(text)[1]]
    assert got == [["pwd=secret11", "user=first", "https://one.example/a"], ["pwd=secret22", "user=second", None]]


def test_documents_of_any_kind_have_a_row(spark):
    text = f"login: example key: abcdef99 {HEX}"
    rows = [(1, text, 5), (1, text, 5), (None, "", 5), (2, None, 5), (3, "x " * 300_000 + HEX, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = secret_scan.span_digests(secret_scan.find_secrets(docs)).collect()
    empty, at = hashlib.sha256(b"").hexdigest(), text.index(HEX)
    one = (1, 0, 0, 1, hashlib.sha256(f"hex:{at}:{at + 32}".encode()).hexdigest(), f"identifier:0:14,key:15:28,hex:{at}:{at + 32}", 2)
    assert [tuple(r) for r in got[:2]] == [one, one]
    assert {tuple(r) for r in got[2:4]} == {(None, 0, 0, 0, empty, "", 0), (2, 0, 0, 0, empty, "", 0)}
    assert got[4].spans == "hex:600000:600032"
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
