"""Tests for secret detection and redaction. All credentials here are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from spendstrata.llm import probability, queries
from spendstrata.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from spendstrata.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import made_up
from tests.llm.brute_force import read


def key(encoding: str, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def find_pattern_spans(text: str | None, group: int = 2) -> list[tuple[str, int, int]]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assign_regex, text or "", re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_distributions_match_reference_values():
    assert [probability.chi2_cutoff(0.05, dof) for dof in (1, 2, 7)] == pytest.approx(
        [3.841, 5.991, 14.067], abs=1e-3
    )
    assert probability.binomial_cdf(1, 4, 0.5) == 5 / 16


@pytest.mark.parametrize(
    ("encoding", "length"),
    [("hex", 32), ("base32", 26), ("base62", 20), ("base64url", 86)],
)
def test_random_keys_have_roughly_uniform_p_values(encoding, length):
    p_values = np.array(
        [
            randomness_p_value(key(encoding, length, seed), encoding)
            for seed in range(2000)
        ]
    )
    assert (p_values < 0.001).mean() < 0.005 and 0.35 < (p_values < 0.5).mean() < 0.6


@pytest.mark.parametrize(
    "token",
    [
        "0" * 31 + "1",
        "ab" * 12,
        "AbstractSingletonProxyFactoryBeanDefinitionReader",
        "0011" * 9,
    ],
)
def test_structured_tokens_fail_randomness_checks(token):
    assert randomness_p_value(token, infer_encoding(token)) < 0.001


def test_finds_and_redacts_patterns_and_random_tokens_with_edge_case_rows(
    spark, odd_rows, no_documents
):
    texts = [
        f'é😀 "Api_Key" :  "{key("hex", 20, 1)}" AKIA{"X" * 14} AKIA{"X" * 13} {"a" * 15}',
        "token=secret=short1 ſecret=abcdefghijklmnop token:token :abcdefghijklmnop passwd\t=abcdefghijklmnop",
        f"Bearer {key('base64', 43, 2)}= and internationalizationrules_v2_final_final_draft",
    ]
    rows = odd_rows + list(enumerate(texts, 50))
    documents_df = made_up.make_documents_df(spark, rows)
    expected = [(row[0], find_pattern_spans(row[1])) for row in rows[:-1]] + [
        (52, [("random", 7, 51)])
    ]
    assert find_secrets(documents_df).collect() == expected

    redacted_df = redact_secrets(documents_df, "<>")
    expected_texts = {
        9: "<>",
        50: f'é😀 "Api_Key" :  "<>" <> AKIA{"X" * 13} {"a" * 15}',
    }
    expected_texts |= {
        51: texts[1].replace("secret=short1", "<>"),
        52: f"Bearer <>{texts[2][51:]}",
    }
    assert redacted_df.columns == documents_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        expected_texts.get(row[0], row[1]) for row in rows
    ]
    assert find_secrets(no_documents).collect() == []


def test_false_discovery_rate_is_low_when_identifiers_outnumber_keys(spark):
    def make_identifier(seed: int, length: int) -> str:
        return "".join(map(str.title, made_up.words(20, seed)))[:length]

    tokens = [
        (make_identifier(n, length), False, length)
        for n in range(600)
        for length in (20, 40)
    ]
    tokens += [
        (key("base62", length, n), True, length)
        for n in range(100)
        for length in (20, 40)
    ]
    rows = [
        (n, f"{made_up.generate_prose(80, n)} {token}")
        for n, (token, _, _) in enumerate(tokens)
    ]
    flagged = [
        tokens[row.doc_id][1:]
        for row in find_secrets(made_up.make_documents_df(spark, rows)).collect()
        if row.spans
    ]
    assert sum(not is_key for is_key, _ in flagged) <= 0.08 * len(flagged)
    assert flagged.count((True, 40)) >= 97 and flagged.count((True, 20)) >= 80


def test_corpus_findings_match_reference_regexes(spark, small_dir):
    texts = dict(read(small_dir, "documents", "doc_id", "text"))
    findings = queries.secret_findings(spark, small_dir).collect()
    assert len(findings) == len(texts) and any(row.spans for row in findings)
    for row in findings:
        spans = find_pattern_spans(texts[row.doc_id], group=0)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_assignment_findings_start_at_keyword(spark, tmp_path):
    texts = [
        f'é😀\0 Token = "{"0a" * 8}"',
        f"api_key:AKIA{'X' * 14}",
        "passwd=elevenchars",
        None,
    ]
    made_up.make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (1, 0, 1, "assign:4:29,hex:13:29"),
        (1, 1, 0, "assign:0:26,access:8:26"),
        *[(0, 0, 0, "")] * 2,
    ]
    assert sorted(queries.secret_findings(spark, tmp_path).collect()) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for doc_id, (*counts, serialized_spans) in enumerate(expected)
    ]
