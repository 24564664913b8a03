"""Test PII detection against Python regexes, and disclosure control against hand-computed cases.

All addresses, numbers and names in these tests are synthetic.
"""

import random
import re
from collections import Counter
from hashlib import sha256
from math import log

from pyspark.sql import functions as F

from kilocast.llm import plans
from kilocast.llm.pii import DisclosurePolicy, sanitise
from kilocast.sources.tables import read_table
from tests.llm import corpus
from tests.support import physical_plan


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(match)[::-1])
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_sanitised(spark, texts, **policy_options):
    sanitised_df = sanitise(
        corpus.create_documents_df(spark, texts), DisclosurePolicy(**policy_options)
    )
    return sanitised_df.sort("doc_id").collect()


def test_overlapping_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "a@b.cd",
        "x.y",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_",
        "😀",
        "é",
        "\n",
        "\ufeff",
        "0",
        "1",
    ]
    parts += ["255", "256", "0001", "1.2.3.4", "+1 (555) 010-9999"]
    parts += ["4111 1111 1111 1111", "30569309025904"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(2500)]
    actual = collect_sanitised(spark, texts, threshold=2)
    assert {span.kind for row in actual for span in row.spans} == set(REFERENCE_RULES)
    for text, row in zip(texts, actual, strict=True):
        assert [span[:3] for span in row.spans] == reference_spans(text)
        expected, offset = "", 0
        for kind, start, end in reference_spans(text):
            if end > offset:
                expected = f"{expected}{text[offset:start]}[{kind.upper()}]"
                offset = end
        assert row.text == expected + text[offset:]


class TestDisclosure:
    """The email address appears in 4 of 64 documents, so its information content is 4 bits."""

    LETTERS = [
        f"dear Zorblat of Quenton in Marwick, zb@example.com, ref{n}" for n in range(4)
    ]
    OTHERS = [
        f"Marwick {n}" if n < 4 else f"dear queen of in ref {n}" for n in range(60)
    ]

    def test_generalises_or_redacts_terms_by_disclosure_risk(self, spark):
        long_letter = self.LETTERS[0] + " 😀" * 200 + " ZORBLAT Zorblats"
        actual = collect_sanitised(
            spark, [long_letter, *self.LETTERS[1:], *self.OTHERS], min_texts=2
        )
        assert actual[1].text == "dear [REMOVED] of que… in Marwick, [EMAIL], ref1"
        assert [span[:3] for span in actual[1].spans] == [
            ("term", 5, 12),
            ("term", 16, 23),
            ("email", 36, 50),
        ]
        assert actual[0].text.endswith("😀 [REMOVED] Zorblats")
        assert [(row.text, row.spans) for row in actual[4:]] == [
            (text, []) for text in self.OTHERS
        ]

    def test_threshold_is_fraction_of_information_content(self, spark, as_if_huge):
        # Half of the documents with "Marwick" contain the address, so it reveals 3 of the 4 bits.
        for threshold, is_retained in ((0.76, True), (0.74, False)):
            actual = collect_sanitised(
                spark, self.LETTERS + self.OTHERS, threshold=threshold
            )
            assert ("Marwick" in actual[0].text) == is_retained and actual[
                4
            ].text == "Marwick 0"


def test_redacts_name_that_only_occurs_with_ip_address(spark):
    actual = collect_sanitised(spark, ["ask Zorblat at 10.0.0.1", *["ask at once"] * 9])
    assert actual[0].text == "ask [REMOVED] at [IP]"


def test_redacts_name_regardless_of_distance_from_email(spark):
    body = "and so on " * 500
    actual = collect_sanitised(spark, [f"Zorblat {body}zb@example.com", *[body] * 9])
    assert actual[0].text == f"[REMOVED] {body}[EMAIL]"


def test_distant_mentions_count_as_cooccurrences(spark):
    body = "and so on " * 50
    letters = [
        "Zorblat zb@example.com",
        *(f"Zorblat {body * n}zb@example.com" for n in (1, 2, 3)),
    ]
    assert (
        collect_sanitised(spark, [*letters, *[body] * 60])[0].text
        == "[REMOVED] [EMAIL]"
    )


def test_redaction_matches_brute_force_on_random_texts(spark):
    rng, threshold = random.Random(0), 0.7
    vocabulary = [
        "".join(rng.choices("abcde", k=rng.randrange(3, 6))) for _ in range(200)
    ]
    hosts = [f"10.0.0.{n}" for n in range(25)] + [
        "10.0.1.1 10.0.1.2",
        *["10.0.2.1"] * 5,
    ]
    texts = [
        " ".join(
            rng.choices(vocabulary, k=5)
            + ["so"] * 80
            + rng.choices(hosts, k=rng.randrange(3))
        )
        for _ in range(90)
    ]
    texts += texts[:11]

    def stem(word):
        return word[:3] + "…" * (len(word) > 3)

    entities = [
        {text[start:end] for _, start, end in reference_spans(text)} for text in texts
    ]
    terms = [
        {term for word in text.split() for term in (word, stem(word))} for text in texts
    ]

    def discloses(term, entity):
        cooccurrences = [
            entity in doc_entities
            for doc_entities, doc_terms in zip(entities, terms)
            if term in doc_terms
        ]
        prior = sum(entity in doc_entities for doc_entities in entities) / len(texts)
        return (
            log(sum(cooccurrences) / len(cooccurrences) / prior) / -log(prior)
            >= threshold
        )

    def redact(word, doc_entities):
        if word in doc_entities:
            return "[IP]"
        safe_terms = (
            term
            for term in (word, stem(word))
            if not any(discloses(term, e) for e in doc_entities)
        )
        return next(safe_terms, "[REMOVED]")

    expected = [
        " ".join(redact(w, doc_entities) for w in t.split())
        for t, doc_entities in zip(texts, entities)
    ]
    assert all(
        any(marker in text for text in expected) for marker in ("…", "[REMOVED]")
    )
    assert [
        row.text for row in collect_sanitised(spark, texts, threshold=threshold)
    ] == expected


def test_min_texts_counts_only_distinct_texts(spark):
    duplicate_texts = ["Zorblat a@example.com"] * 9
    distinct_texts = [f"{n} Quenton and b@example.com" for n in range(3)]
    actual = collect_sanitised(
        spark, [*duplicate_texts, *distinct_texts, *["and"] * 40], min_texts=2
    )
    assert (actual[0].text, actual[9].text) == (
        "Zorblat [EMAIL]",
        "0 [REMOVED] and [EMAIL]",
    )


def test_redacts_protected_terms_and_terms_that_disclose_them(spark):
    texts = [f"{n} has Grue-Pox and takes zorbamol" for n in range(3)] + [
        "0 has and takes"
    ] * 30
    actual = collect_sanitised(
        spark, [*texts, "a grue-poxy day"], protected_terms=["grue-pox", "(a|b)"]
    )
    assert actual[0].text == "0 has [PROTECTED] and takes [REMOVED]"
    assert actual[-1].text == "a grue-poxy day"


def test_handles_edge_case_rows(spark):
    pathological_text = (
        "a" * 300_000
        + " "
        + "1 " * 200_000
        + "2" * 300_000
        + " x@"
        + "y." * 100_000
        + "z"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "10.0.0.1"),
        (3, "10.0.0.1"),
        (3, "none"),
        (None, "10.0.0.1"),
    ]
    rows += [
        (4, pathological_text),
        (5, " ".join(f"none 😀{n}@example.com name{n}" for n in range(5_000))),
    ]
    docs_df = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    actual = sanitise(docs_df.withColumn("spans", F.lit("?"))).collect()
    assert corpus.conflicting_columns_preserved(actual)
    assert Counter((row.doc_id, row.text, len(row.spans)) for row in actual) == Counter(
        [
            (1, None, 0),
            (2, "", 0),
            (3, "none", 0),
            *((n, "[IP]", 1) for n in (3, 3, None)),
        ]
        + [(4, "[REMOVED] " + "1 " * 200_000 + "222… [EMAIL]", 3)]
        + [(5, " ".join(["none 😀[EMAIL] [REMOVED]"] * 5_000), 10_000)]
    )
    assert collect_sanitised(spark, []) == []


def test_plan_matches_reference_on_sample_documents_without_python_udfs(
    spark, medium_dir
):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    result_df = plans.personal_data(spark, medium_dir)
    assert "Python" not in physical_plan(result_df)
    for row in result_df.collect():
        spans = reference_spans(texts.pop(row.doc_id))
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("term"))
            == serialised_spans
        )
    assert not texts
