"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callrank.llm import queries
from callrank.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from callrank.llm.sanitisation import DisclosurePolicy, find_revealing_terms, sanitise
from tests.llm import made_up
from tests.support import as_if_large, read_rows, records

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.-+ (é٣",
    "1",
    "25",
    "256",
    "0007",
    "1.2.3",
    "b.c",
    "4111111111111111",
    "555 0100",
]


def expected_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(c) for c in reversed(match) if c.isdigit()]
        luhn = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_find_identifiers_matches_reference_patterns(text):
    assert find_identifiers(text) == expected_pii_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not expected_pii_spans(text)


def test_long_runs_are_scanned_in_linear_time():
    assert find_identifiers("a" * 500_000 + "@ " + "1" * 200_000 + ".1.1.1") == []


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [f"the town market {made_up.random_text(rng, 20)}" for _ in range(200)]
    texts += [
        f"Quixley of Marrowby, the {i}th: Q@example.com, said quixley" for i in range(5)
    ]
    texts += ["Copied Zwirn 10.0.0.1"] * 40
    return list(enumerate(texts))


def test_disclosure_is_fraction_of_entity_information_content(spark, rows):
    policy = DisclosurePolicy(max_disclosure=-1, adjacent=0)
    actual = find_revealing_terms(made_up.documents(spark, rows), policy).collect()
    assert {row.entity for row in actual} == {"email:q@example.com"}
    disclosures = {row.term: row.disclosure for row in actual}
    for term in ("quixley", "the", "of"):
        doc_freq = sum(term in re.findall(r"\w+", text.lower()) for _, text in rows)
        entity_info = math.log(len(rows) / 5)
        assert disclosures[term] == pytest.approx(
            math.log(len(rows) / doc_freq) / entity_info
        )
    assert disclosures["[qu…]"] == pytest.approx(1) and disclosures["[ma…]"] < 0.1


def test_revealing_terms_are_generalised_or_redacted(spark, rows):
    policy = DisclosurePolicy(
        adjacent=0, taxonomy={"of": "word", "said": "word", "the": "word"}
    )
    with as_if_large(spark):
        actual = records(sanitise(made_up.documents(spark, rows), policy))
    actual = {row["row"]["doc_id"]: row for row in actual}
    assert (
        actual[200]["sanitised"]
        == "[REMOVED] [word] [ma…], the 0th: [EMAIL], [word] [REMOVED]"
    )
    spans = [tuple(span.values()) for span in actual[200]["spans"]]
    assert spans[:2] == [("email", 30, 43), ("term", 0, 7)]
    assert actual[244]["sanitised"] == "Copied Zwirn [IP]"
    assert all(
        (actual[i]["sanitised"], actual[i]["spans"]) == (text, [])
        for i, text in rows[:200]
    )


def test_redacts_rare_name_linked_to_identifier_only_once(spark, rows):
    filler = "the town market"
    expected = {
        f"Yonder {filler} Marwick, the town: +1 555 010 0199": (
            f"Yonder {filler} [ma…], the town: [PHONE]"
        ),
        f"Wyxley, Hither {filler} j.wyxley@example.org": f"[REMOVED], Hither {filler} [EMAIL]",
        f"Oxlade 10.0.0.2 {filler}": f"[REMOVED] [IP] {filler}",
        f"Oxlade {filler} 10.0.0.2": f"[REMOVED] {filler} [IP]",
        "Copied Zwirn 10.0.0.1": "[REMOVED] [REMOVED] [IP]",
    }
    docs = made_up.documents(
        spark, [*rows[:200], *rows[-40:], *enumerate(expected, 300)]
    )
    for row in records(sanitise(docs)):
        assert row["sanitised"] == expected.get(row["row"]["text"], row["row"]["text"])


@pytest.mark.parametrize("gaps", [(60, 60, 60, 60), (2, 2, 2, 60, 600, 6000)])
def test_redacts_name_at_any_distance_from_recurring_identifier(spark, rows, gaps):
    # These letters are synthetic test data.
    bodies = [f"letter{i} {'the town ' * gap}" for i, gap in enumerate(gaps)]
    letters = [f"Wyxley {body}+1 555 010 0142" for body in bodies]
    docs = made_up.documents(spark, [*rows[:200], *enumerate(letters, 300)])
    disclosures = {
        row.term: row.disclosure for row in find_revealing_terms(docs).collect()
    }
    assert disclosures.get("wyxley") == pytest.approx(1)
    actual = records(sanitise(docs).filter("row.doc_id >= 300").orderBy("row.doc_id"))
    assert [row["sanitised"] for row in actual] == [
        f"[REMOVED] {body}[PHONE]" for body in bodies
    ]


def test_sanitise_handles_edge_case_rows(spark):
    expected = {text: text for text in made_up.EDGE_CASE_TEXTS} | {
        "😀 +4222222222222 x": "😀 [PHONE] x",
        "a@b.c": "[EMAIL]",
        "word " * 30_000 + "1.2.3.4": "word " * 30_000 + "[IP]",
        "rare " * 30_000 + "1.2.3.5": "[REMOVED] " * 30_000 + "[IP]",
        "1.2.3.256 and 4111 1111 1111 1112": "1.2.3.256 and 4111 1111 1111 1112",
    }
    rows = [*enumerate(expected), (None, "a@b.c"), (8, "a@b.c"), (0, "a@b.c")]
    docs = made_up.documents(spark, rows)
    actual = records(sanitise(docs))
    assert len(actual) == len(rows) and {row["row"]["spans"] for row in actual} == {
        "kept"
    }
    assert all(row["sanitised"] == expected[row["row"]["text"]] for row in actual)
    assert sanitise(docs.limit(0)).count() == 0


def test_entity_in_every_document_has_no_revealing_terms(spark):
    docs = made_up.documents(spark, [(i, f"page{i} imprint a@b.c") for i in range(5)])
    assert find_revealing_terms(docs).count() == 0


def test_personal_data_spans_job_matches_reference_patterns(spark, larger_dir):
    actual = {
        row["doc_id"]: row
        for row in records(queries.personal_data_spans(spark, larger_dir))
    }
    assert any("term:" in row["spans"] for row in actual.values())
    for doc in read_rows(larger_dir, "documents"):
        spans, row = expected_pii_spans(doc["text"]), actual.pop(doc["doc_id"])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialised.encode()).hexdigest()
        assert row["spans"].startswith(serialised) and bool(row["spans"]) == bool(spans)
        assert all(
            row[f"n_{k}"] == sum(s[0] == k for s in spans) for k in REFERENCE_PATTERNS
        )
    assert not actual
