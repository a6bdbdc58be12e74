import hashlib
import re

from pyspark.sql import functions as F

from lodgestar.llm.jobs import secret_spans
from lodgestar.llm.secret_scan import RULES, find_secrets, trigram_query

# All credentials below are made up for the tests.
KEY = "AKIA" + "Q7" * 8
TEXTS = [f"password = hunter22 and TOKEN:'abcdef'", "token=abc secret=a", f"é{KEY}\n{KEY[:12]}",
         "f" * 24 + " " + "0a" * 11, f"api_key: {KEY} apikey=\"{'ab' * 14}\"", "secret=token=password=xyz",
         "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "aB3" * 12, "xoxb-123456789012-abc", "pass word tok en",
         "😀 passwd  :  \"q.w-e_r/t=\" 😀 " * 30]


def plain_spans(text):
    spans = []
    for place, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(match[rule.group]) >= rule.least:
                spans.append((match.start(), place, match.end(), rule.kind))
    return sorted(spans)


def test_queries_hold_the_mandatory_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert trigram_query("[0-9a-f]+") == []
    assert {"tok", "oke", "ken"} in trigram_query(RULES[0].pattern)
    assert {"api", "pik", "ike", "key"} in trigram_query(RULES[0].pattern)
    assert trigram_query("ab(cd)?e*x") == []
    assert sorted(map(sorted, trigram_query("ab[cd]e"))) == [["abc", "bce"], ["abd", "bde"]]


def test_spans_equal_a_full_scan(documents, odd_texts):
    rows = list(enumerate(odd_texts + TEXTS)) + [(None, TEXTS[0]), (0, None)]
    docs = documents(rows).withColumn("secrets", F.lit("a column of its own"))
    found = find_secrets(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [tuple(s) for s in row.secrets] == plain_spans(row.doc.text)


def test_empty_table(documents):
    assert find_secrets(documents([])).collect() == []


def test_digest_covers_the_basic_kinds(spark, documents, tmp_path):
    documents([(1, TEXTS[2]), (2, None), (3, TEXTS[7])]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in secret_spans(spark, str(tmp_path)).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex, found[1].spans) == (0, 1, 0, "access:1:21")
    assert found[1].base_sha256 == hashlib.sha256(b"access:1:21").hexdigest()
    assert found[2].base_sha256 == found[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[3].spans == "github:0:40"
