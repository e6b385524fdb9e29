"""Secret scan against Python's own matcher; all credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from dimflow.llm import credential_scan as C

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def strong(text):
    text = text or ""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(out)


def scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = C.find_credentials(docs).orderBy("doc_id").select("credentials").collect()
    return [[tuple(x) for x in r.credentials] for r in rows]


def test_strong_findings_equal_plain_matching(spark):
    rng = random.Random(4)
    parts = ["password=", "Token: ", 'api_key" : "', "SECRET =", "AKIA", "AKIA" + "Q7" * 8, "deadbeef" * 4, "é𝛑 ", "\n", " ",
             "abc12345", "=", "x" * 9, "0" * 40, "passwd:short", ";", "AKIAAKIA99", "токен"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(300)] + [None, "", "secret=" * 40]
    for text, got in zip(texts, scan(spark, texts)):
        assert [x for x in got if x[1] < 3] == strong(text), text


def test_weak_parts_need_their_complement(spark):
    key, token, url = "AKIA" + "B2" * 8, "aB3" * 10, "https://store.example.com/x"
    far = " word" * 200
    kinds = [[C.KINDS[x[1]] for x in found] for found in scan(spark, [
        f"{token} {url}", f"id {key} and {token}", f"{key}{far} {token}", f"{key} {url}", f"{key} {token} {url}",
        f"{url} password=abcdefgh1 {key}", f"{key}{far}{key} {token}"])]
    assert kinds == [[], ["access", "token"], ["access"], ["access"], ["access", "token", "address"],
                     ["address", "assign", "access"], ["access", "access", "token"]]


def test_weak_identifiers_link_their_secrets(spark):
    key = "wJ4r" * 10
    texts = [f"aws_access_key_id = ASIA{'C3' * 8}\naws_secret_access_key = {key}", f"ASIA{'C3' * 8} {key}",
             f"AccountName=store1234567;AccountKey={key}{key}==;", f'"client_id": "app-12345678", "signing": "{key}"',
             f"ASIA{'C3' * 8} alone", f"client_id=app-12345678{' word' * 200} {key}", f"aws_access_key_id=AKIA{'B2' * 8} {key}"]
    kinds = [[C.KINDS[x[1]] for x in found] for found in scan(spark, texts)]
    assert kinds == [["identifier", "token"]] * 4 + [[], [], ["access", "token"]]
    left = C.redact_credentials(spark.createDataFrame([(x,) for x in texts[:4]], "text string")).collect()
    assert not any(key in r.text for r in left)


def test_redaction_and_text_form(spark):
    docs = spark.createDataFrame([("é password=abcdefgh1 end", 1), ("clean", 2), (None, 3), ("api_key=" + "ab" * 20, 4)], "text string, credentials int")
    left = C.redact_credentials(docs.withColumnRenamed("credentials", "doc_id")).orderBy("doc_id").collect()
    assert [r.text for r in left] == ["é [secret] end", "clean", None, "[secret]"]
    spans = C.find_credentials(docs.select("text")).select(C.spans_text(F.col("credentials"))).collect()
    assert [r[0] for r in spans] == ["assign:2:20", "", "", "assign:0:48,hex:8:48"]


def test_empty_table(spark):
    assert C.find_credentials(spark.createDataFrame([], "text string")).count() == 0
