"""Tests for PII sanitisation. All names, addresses, phone numbers and card numbers are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_row_occurrences,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiermill import scratch
from tiermill.llm.identifiers import find_identifiers
from tiermill.llm.jobs import personal_data
from tiermill.llm.sanitisation import sanitise

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_find_identifiers(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [*"a@.-+ (é1", "b.c", "@d.e", "1.2", "255.", "256.", "0007.", "+49"]
FRAGMENTS += ["4111", "1111 1111", "4111111111111111"]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_find_identifiers_matches_reference_patterns(text):
    assert [span[:3] for span in find_identifiers(text)] == reference_find_identifiers(
        text
    )


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "+1 ", "a@", "7" * 5000 + "."], ids=len
)
def test_scans_long_near_matches_in_linear_time(unit):
    text = unit * (400_000 // len(unit)) + " x@y.zz"
    assert find_identifiers(text)[-1][:3] == ("email", len(text) - 6, len(text))


def test_masks_identifiers_and_preserves_edge_case_rows(spark):
    """1.2.3.256 is not a valid IP, but "256" and "or" occur only with these entities and are redacted."""
    raw_text = "😀 ann@mail.test, 10.0.0.1, 1.2.3.256, 4111-1111-1111-1111 or +1 (555) 010-9999."
    masked_text = "😀 [EMAIL], [IP], 1.2.3., [CARD]  [PHONE]."
    rows = [(1, raw_text), (1, raw_text), (None, raw_text), (2, "1.2.3.4@mail.test")]
    result_df = sanitise(create_corpus_df(spark, rows + make_edge_case_rows()))
    expected = [
        (1, masked_text),
        (1, masked_text),
        (None, masked_text),
        (2, "[EMAIL]"),
        *make_edge_case_rows(),
    ]
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(expected)
    overlapping_spans = result_df.where("doc_id = 2").first().spans
    assert [span[:3] for span in overlapping_spans] == [("email", 0, 17), ("ip", 0, 7)]
    assert_extra_columns_preserved(result_df, "spans")


def test_generalises_or_removes_revealing_terms(spark):
    """The email address occurs in 4 of 100 documents, so its information content is log(25).

    "Quibbleton" and "Zyxwell" occur only in those documents and disclose 100% of it. The stem "qui"
    occurs in 94 documents and discloses 2%; "zyx" discloses 100%. "Harbour" occurs in 8 and
    discloses 78%. Of the first words, "anranu" and "vulo" occur nowhere else, and only "anr" is a
    shared stem. The words and stems of the six duplicates never occur without their email address.
    """
    template = "{} asks Quibbleton Zyxwell of the harbour at {} today"
    pii_rows = [
        (n, template.format(generate_text(n, 1), "qz@mail.test")) for n in range(4)
    ]
    duplicate_rows = [(n, "only Wombatson uses w@mail.test") for n in range(4, 10)]
    clean_rows = [
        (n, f"who asks of the quiet {generate_text(n, 5)} at home today")
        for n in range(10, 96)
    ]
    clean_rows += [(n, "the quiet harbour") for n in range(96, 100)]
    result_df = sanitise(
        create_corpus_df(spark, pii_rows + duplicate_rows + clean_rows)
    )

    redacted_template = template.replace("Quibbleton Zyxwell", "Qui* ")
    first_words = ["anr*", "toor", "lora", ""]
    expected = [
        (n, redacted_template.format(word, "[EMAIL]"))
        for n, word in enumerate(first_words)
    ]
    expected += [(n, "   [EMAIL]") for n in range(4, 10)]
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(
        expected + clean_rows
    )

    strict_df = sanitise(
        create_corpus_df(spark, pii_rows + duplicate_rows + clean_rows),
        max_disclosure=0.7,
    )
    assert "harbour" not in strict_df.where("doc_id = 0").first().text


def test_generalises_rare_name_when_email_occurs_once(spark):
    clean_rows = [
        (n, f"please ask the woman at {generate_text(n, 2)}") for n in range(1, 1200)
    ]
    result_df = sanitise(
        create_corpus_df(
            spark, [(0, "Please ask Wombatson at w@mail.test"), *clean_rows]
        )
    )
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(
        [(0, "Please ask Wom* at [EMAIL]"), *clean_rows]
    )


@pytest.mark.parametrize(("n_copies", "n_docs"), [(1, 200), (3000, 10_000)])
def test_redacts_name_regardless_of_duplicate_count_and_corpus_size(
    spark, n_copies, n_docs
):
    duplicate_rows = [
        (n, "Please ask Wombatson at w@mail.test") for n in range(n_copies)
    ]
    clean_rows = [(n, "please ask the woman at home") for n in range(n_copies, n_docs)]
    expected = [(n, "Please ask Wom* at [EMAIL]") for n in range(n_copies)]
    result_df = sanitise(create_corpus_df(spark, duplicate_rows + clean_rows))
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(
        expected + clean_rows
    )


@pytest.mark.parametrize("n_near", [0, 3])
def test_redacts_name_regardless_of_distance_from_email(spark, n_near):
    gaps = ["and so on " * (1 if n < n_near else 500) for n in range(10)]
    pii_rows = [(n, f"Wombatson {gap}w@mail.test") for n, gap in enumerate(gaps)]
    clean_rows = [(n, "a woman and so on") for n in range(10, 200)]
    expected = [(n, f"Wom* {gap}[EMAIL]") for n, gap in enumerate(gaps)]
    result_df = sanitise(create_corpus_df(spark, pii_rows + clean_rows))
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(
        expected + clean_rows
    )


def test_name_inside_email_does_not_lower_disclosure_score(spark):
    pii_rows = [
        (n, "ask " + "Wombatson at " * (n < 3) + "wombatson@mail.test")
        for n in range(10)
    ]
    clean_rows = [(n, "ask the woman at home") for n in range(10, 200)]
    expected = [(n, "ask " + "Wom* at " * (n < 3) + "[EMAIL]") for n in range(10)]
    result_df = sanitise(create_corpus_df(spark, pii_rows + clean_rows))
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(
        expected + clean_rows
    )


def brute_force_revealing_spans(texts, max_disclosure):
    """Yield the spans of revealing terms in each text by scoring every (email, word) pair."""
    email_re = re.compile(REFERENCE_PATTERNS["email"])
    word_re = re.compile(r"\w+")
    doc_tokens = [
        (set(m[0] for m in email_re.finditer(text)), set(word_re.findall(text)))
        for text in texts
    ]
    doc_freq = Counter(
        key
        for emails, words in doc_tokens
        for key in (*emails, *words, *product(emails, words))
    )

    def score_disclosure(entity, term):
        return 1 - log(doc_freq[term] / doc_freq[entity, term]) / log(
            len(texts) / doc_freq[entity]
        )

    for text, (entities, _) in zip(texts, doc_tokens):
        words = word_re.finditer(email_re.sub(lambda match: " " * len(match[0]), text))
        yield [
            w.span()
            for w in words
            if any(score_disclosure(e, w[0]) > max_disclosure for e in entities)
        ]


@pytest.mark.parametrize("max_disclosure", [0.55, 0.9])
def test_redacted_terms_match_brute_force(spark, max_disclosure):
    rng, texts = random.Random(1), []
    for n in range(150):
        tokens = generate_text(n, 40).split()
        for person_id in rng.sample(range(40), rng.randint(0, 3)):
            tokens += [
                f"p{person_id}@mail.test",
                f"p{person_id}@work.test",
                f"team{person_id // 3}",
            ]
            tokens += [f"name{person_id}"] * rng.randint(0, 2)
        texts += [" ".join(rng.sample(tokens, len(tokens)))] * rng.choice([1, 1, 1, 5])
    rows = sanitise(create_corpus_df(spark, enumerate(texts)), max_disclosure).collect()
    actual = {
        row.doc_id: [s[1:3] for s in row.spans if s.kind == "term"] for row in rows
    }
    assert actual == dict(enumerate(brute_force_revealing_spans(texts, max_disclosure)))


def test_redacts_all_names_in_long_contact_list(spark):
    contact_list = "\n".join(f"Name{n} p{n}@mail.test" for n in range(10_000))
    clean_rows = [(n, "no names") for n in range(1, 20)]
    expected = [(0, "\n".join(["Nam* [EMAIL]"] * 10_000)), *clean_rows]
    result_df = sanitise(create_corpus_df(spark, [(0, contact_list), *clean_rows]))
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(expected)


def test_personal_data_job_includes_reference_spans(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_find_identifiers(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("term"))
            == serialised_spans
        )
        assert spans or not row.spans


def test_scores_common_and_rare_terms_with_single_vocabulary_join(spark, monkeypatch):
    plans, materialize = {}, scratch.materialize

    def materialize_spy(df, label):
        plans[label] = get_physical_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    monkeypatch.setattr("tiermill.llm.sanitisation.MAX_BROADCAST_ROWS", 100)
    texts = [
        f"ask wombatson w@mail.test {'note' if n else 'quib'}{n}" for n in range(30)
    ]
    texts += ["ask zyxwell z@mail.test", *(f"ask note{n}" for n in range(100))]
    rows = sanitise(create_corpus_df(spark, enumerate(texts))).collect()
    actual = {
        row.doc_id: [s[1:3] for s in row.spans if s.kind == "term"] for row in rows
    }
    assert actual == dict(enumerate(brute_force_revealing_spans(texts, 0.9)))
    assert actual[0] and actual[30]
    assert plans["revealing"].count("Join") == 1
