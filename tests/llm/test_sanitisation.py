"""Tests for PII detection against reference regexes, and disclosure risk on a handcrafted corpus.

All addresses, names and numbers here are synthetic.
"""

import hashlib
import math
import random
import re

import pytest

from spinledger.llm.queries import find_pii_spans
from spinledger.llm.sanitisation import Sanitiser
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, sort_rows, generate_text
from tests.support import collect_sorted, session_settings


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_summary(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    formatted_spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES]
    return (
        *counts,
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
        formatted_spans,
    )


def test_detected_entities_match_reference_regexes(spark, tmp_path):
    fragments = [
        "a@b.co",
        "10.0.0.1",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
    ]
    fragments += [*"@.+- _7é😀\n", "x", "000000000000", "99999999999999999999999"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    texts += [
        *BLANK_TEXTS,
        "a@b.co_c@d.ef",
        "999.1.1.1.1",
        "1.2.3.000000000000004",
        "1 " * 20_000,
    ]
    texts += [f"{generate_text(1, 100_000)} late@example.test", "a@" + "b." * 20_000]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    summaries = collect_sorted(find_pii_spans(spark, str(tmp_path)))
    for (doc_id, *summary_fields, spans), text in zip(summaries, texts, strict=True):
        entity_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("term")
        )
        assert (*summary_fields, entity_spans) == reference_summary(text), doc_id


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_generalises_or_redacts_only_identifying_terms(spark, broadcast_limit):
    # 'Quillby', 'Zyxford' and the prefix 'zyx' occur only in Ann's documents; 'qui' is common.
    # 'harbour' occurs in all of her documents but also in others. 'lighthouse', 'Onlyonce' and
    # 'Call' each occur in only one distinct text, close to its PII entities.
    cases = [
        (
            "😀 Ann Quillby of Zyxford harbour: annq@example.test",
            "😀 Ann Qui* of [REDACTED] harbour: [EMAIL]",
        ),
        (
            "Ask ANNQ@example.test (QUILLBY), zyxford harbour lighthouse",
            "Ask [EMAIL] (QUI*), [REDACTED] harbour [REDACTED]",
        ),
        ("Mr Onlyonce, bob@example.test, 10.0.0.1.", "Mr [REDACTED], [EMAIL], [IP]."),
        (
            "Call +4222222222222 or 1.2.3.4@example.test!",
            "[REDACTED] [PHONE] or [EMAIL]!",
        ),
        ("a" * 200_000 + " @", "a" * 200_000 + " @"),
        (None, ""),
        *[(f"A quiet harbour, {generate_text(n, 5)}",) * 2 for n in range(40)],
    ]
    rows = [
        *[(n, *case) for n, case in enumerate(cases)],
        (None, *cases[1]),
        (1, *cases[1]),
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        sanitised_df = Sanitiser().sanitise(
            make_documents_df(spark, [row[:2] for row in rows])
        )
        assert collect_sorted(sanitised_df, "doc_id", "text") == sort_rows(
            (n, expected) for n, _, expected in rows
        )


def test_threshold_is_fraction_of_entity_information_content(spark):
    # Of 64 documents, 4 contain the entity and 8 the term: log(8) of log(16) nats are disclosed.
    texts = (
        [f"a@b.co harbour {n}" for n in range(4)] + ["harbour"] * 4 + ["hardly"] * 56
    )
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    for threshold, expected in ((0.75, "[EMAIL] har* 0"), (0.76, "[EMAIL] harbour 0")):
        actual = collect_sorted(
            Sanitiser(threshold).sanitise(docs_df), "doc_id", "text"
        )
        assert actual[0][1] == expected and actual[4][1] == "harbour"


def reference_term_spans(texts):
    """Yield each text's identifying term spans by checking every term and email address pair."""
    emails = [list(re.finditer(REFERENCE_RULES["email"][0], text)) for text in texts]
    terms = [list(re.finditer("[a-z]{4,}", text)) for text in texts]
    inverted_index = {}
    for doc_id in range(len(texts)):
        for match in emails[doc_id] + terms[doc_id]:
            inverted_index.setdefault(match[0], set()).add(doc_id)

    def discloses(term, email):
        shared_doc_ids = inverted_index[term[0]] & inverted_index[email[0]]
        term_doc_freq = len(inverted_index[term[0]])
        if len({texts[doc_id] for doc_id in shared_doc_ids}) == 1:
            term_doc_freq += (
                max(term.start() - email.end(), email.start() - term.end(), 0) / 100
            )
        prior = len(inverted_index[email[0]]) / len(texts)
        return math.log(len(shared_doc_ids) / term_doc_freq / prior) >= -0.9 * math.log(
            prior
        )

    for doc_terms, doc_emails in zip(terms, emails):
        identifying_terms = {
            term[0]
            for term in doc_terms
            for email in doc_emails
            if discloses(term, email)
        }
        yield [term.span() for term in doc_terms if term[0] in identifying_terms]


def test_assesses_all_entities_including_those_in_only_one_text(spark):
    filler, rng = " so on" * 100, random.Random(0)
    texts = [
        f"quillby a@b.co{filler} walrus quillby",
        *[f"c@d.co{filler} zyxford"] * 40,
        "quiet",
    ]
    for n in range(150):
        tokens = generate_text(n, 60).split() + [
            f"{rng.randrange(150)}@e.co" for _ in range(n % 4)
        ]
        texts += [" ".join(rng.sample(tokens, len(tokens)))] * rng.choice([1, 1, 3])
    sanitised_rows = sorted(
        Sanitiser().sanitise(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert sanitised_rows[0].text == f"qui* [EMAIL]{filler} walrus qui*"
    assert sanitised_rows[1].text == f"[EMAIL]{filler} [REDACTED]"
    spans = [
        [(span.start, span.end) for span in row.spans if span.kind == "term"]
        for row in sanitised_rows
    ]
    assert spans == list(reference_term_spans(texts))


def test_empty_input_returns_no_rows(spark):
    assert Sanitiser().sanitise(make_documents_df(spark, [])).isEmpty()
