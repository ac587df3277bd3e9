"""Test secret scanning against a brute-force scan of every text with every rule. All credentials are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerspark.llm import queries, secret_scan, trigrams
from ledgerspark.llm.secret_scan import DEFAULT_RULES, FORMAT_RULES, Rule
from tests.llm.texts import row_multiset, make_df, edge_case_rows, read_rows

PLAIN_RULES = (
    DEFAULT_RULES[0],
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]+", min_length=24),
    *FORMAT_RULES,
)
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_TEXTS = [
    f'😀é PassWord = \'hunter22\' and API_KEY":"{HEX}" then {ACCESS}',
    "token:token:abcdefgh secret=short apikey=sixsix ſecret=abcdefgh",
    f"{ACCESS[:-1]} {HEX[:23]} {HEX[:24]} akia{ACCESS[4:]}",
    f"\ufeff{HEX}{ACCESS}\ufeff passwd={ACCESS}",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- ghp_"
    + "x" * 36,
    "see db://someone:madeup@host and xoxb-0000000000-madeup",
    " ".join(f"token={n:06}" for n in range(3000)),
    *("é" * pad + " secret=abcdef" for pad in range(246, 260)),
]


def scan_brute_force(text, rules=PLAIN_RULES):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def holds(query, text):
    term_matches = (
        term in text if isinstance(term, str) else holds(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


PATTERNS = [
    *(rule.pattern for rule in DEFAULT_RULES),
    "ab(cd|e)?fg+h",
    "(abc){2,5}|x[yz]{3}w*vut",
    "a.b(?=cde)c[^d]?",
]


@pytest.mark.parametrize("pattern", PATTERNS[:-1])
@settings(max_examples=25, deadline=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert holds(
        trigrams.regex_to_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))).lower(),
    )


def test_query_includes_only_required_trigrams():
    assert trigrams.regex_to_query("AKIA[A-Z0-9]+").trigrams == {"aki", "kia"}
    assert not holds(
        trigrams.regex_to_query(DEFAULT_RULES[0].pattern), "a pass is a word"
    )
    for pattern in [
        "[0-9a-f]{24,}",
        "abc|d",
        "(abc)*",
        r"\p{L}abc",
        "[a[bc]]def",
        "(?iu)secret",
        PATTERNS[-1],
    ]:
        assert trigrams.regex_to_query(pattern) == trigrams.MATCH_ALL


def test_corpus_digests_match_brute_force(spark, corpus_dir):
    def summarize(text):
        base_spans, all_spans = scan_brute_force(
            text, PLAIN_RULES[:3]
        ), scan_brute_force(text)
        counts = [
            sum(kind == rule.kind for kind, _, _ in base_spans)
            for rule in PLAIN_RULES[:3]
        ]
        base_spans, all_spans = (
            ",".join("{}:{}:{}".format(*span) for span in spans)
            for spans in (base_spans, all_spans)
        )
        return *counts, sha256(base_spans.encode()).hexdigest(), all_spans

    expected = [(doc_id, *summarize(text)) for doc_id, text in read_rows(corpus_dir)]
    assert any(row[-1] for row in expected)
    assert row_multiset(queries.secret_spans(spark, corpus_dir)) == row_multiset(
        expected
    )


def test_finds_and_redacts_secrets_in_edge_case_rows(cluster_like):
    def redact(text):
        secret_offsets = {
            i for _, start, end in scan_brute_force(text) for i in range(start, end)
        }
        return text and "".join(
            "#" * (i - 1 not in secret_offsets) if i in secret_offsets else char
            for i, char in enumerate(text)
        )

    rows = [
        *edge_case_rows(),
        *((None, text) for text in FAKE_SECRET_TEXTS),
        (5, FAKE_SECRET_TEXTS[0]),
        (5, FAKE_SECRET_TEXTS[0]),
    ]
    docs = make_df(cluster_like, rows).withColumns(
        dict.fromkeys(["secrets", "key_id", "rule_nos"], lit(1))
    )
    actual = secret_scan.find_secrets(docs).select(
        "doc_id", "secrets", secret_scan.redacted("#"), "rule_nos"
    )
    assert row_multiset(actual) == row_multiset(
        (doc_id, scan_brute_force(text), redact(text), 1) for doc_id, text in rows
    )


def test_prebuilt_index_determines_candidate_documents(spark):
    docs = make_df(spark, [(1, f"Token=abcdef {HEX}"), (2, f"token=ghijkl {HEX}")])
    index = trigrams.build_inverted_index(docs.where("doc_id = 1"))
    lowercased = f"token=abcdef {HEX}".encode()
    assert row_multiset(index.select("trigram")) == row_multiset(
        {(lowercased[i : i + 3],) for i in range(len(lowercased) - 2)}
    )
    actual = secret_scan.find_secrets(docs, index=index).select(
        "doc_id", "secrets.kind"
    )
    assert row_multiset(actual) == row_multiset([(1, ["assign", "hex"]), (2, ["hex"])])
