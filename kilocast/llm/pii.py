"""Redact PII and the terms that could re-identify it, using only built-in DataFrame functions.

Regexes detect the protected entities: e-mail and IP addresses, card and phone numbers, and any
caller-supplied terms. Masking them is not enough if the same text contains a name or street that is
rare elsewhere, so corpus statistics measure how much each term ``t`` reveals about an entity ``e``:

    disclosure = PMI(e; t) / IC(e) = log(p(e | t) / p(e)) / -log p(e)

This is 0 for a term independent of the entity, and 1 for one that identifies it. A term at or
above the threshold is generalised to a prefix, or removed if the prefix also reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.llm.frames import content_digest, null_to_empty, materialise, join_lookup
from kilocast.operators.skew import repartition_for_compute

# One regex per PII kind. Possessive quantifiers and lookbehinds do not change the matches; they
# keep matching linear and avoid stack overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN_KINDS = (*PII_PATTERNS, "protected", "term")
REDACTION_PLACEHOLDER = "[REMOVED]"

# Every valid match of a pattern above contains a match of this one.
_PII_PREFILTER_PATTERN = r"@|\+[0-9]|[0-9](?:\.[0-9]++\.[0-9]|(?:[\x20-]?[0-9]){13})"
_IP_OCTET_PATTERN = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$"
_LETTER = r"[\p{L}\p{M}\p{N}]"
_NO_LETTER = r"[^\p{L}\p{M}\p{N}]"
_WORD_PATTERN = f"{_LETTER}++"
_MAX_REGEX_ALTERNATIVES = 100
_TOLERANCE_FACTOR = 1 + 1e-9
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term discloses an entity.

    A term co-occurs with an entity in any document that contains both, at any distance. It is
    revealing if its disclosure reaches ``threshold``, as with a name that appears nowhere else.
    Terms that co-occur with the entity in fewer than ``min_texts`` distinct texts are exempt.

    A generalised term keeps its first ``stem_chars`` characters. ``protected_terms`` are additional
    entities, matched case-insensitively as whole words.
    """

    threshold: float = 0.9
    min_texts: int = 1
    stem_chars: int = 3
    protected_terms: Sequence[str] = ()


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with its sanitised form, and add the ``spans`` that were replaced.

    A span has a ``kind`` from ``SPAN_KINDS``, a ``start`` and exclusive ``end`` in code points of
    the original text, and a ``replacement``. Spans are sorted by start, then kind, and may overlap.
    Each pattern's leftmost matches are used, and those that fail validation are dropped. A
    revealing term is replaced throughout the documents that also contain the entity, so documents
    without entities are unchanged.

    Null and empty texts are unchanged and have no spans. Duplicate texts and rows count as separate
    documents, but as one text for ``min_texts``. Ids are only used for salting, and may be null or
    duplicated. Empty input returns an empty result.
    """
    corpus = docs.select(null_to_empty(text_column).alias("text"))
    texts = _find_entity_mentions(corpus, policy.protected_terms)
    mentions = texts.select("key", F.inline("mentions"))
    entity_spans = mentions.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )
    term_spans = _find_term_spans(texts, _find_revealing_terms(corpus, texts, policy))
    return join_lookup(
        docs,
        _replace_spans(texts, entity_spans.drop("entity").unionByName(term_spans)),
        {"key": content_digest(null_to_empty(text_column))},
        lambda match: {
            text_column: F.coalesce(match["text"], text_column),
            "spans": F.coalesce(match["spans"], F.array()),
        },
        salt_by=F.col(id_column),
    )


def _find_entity_mentions(
    corpus: DataFrame, protected_terms: Sequence[str]
) -> DataFrame:
    """Return ``key``, ``text``, ``copies`` and ``mentions`` per distinct text with an entity."""
    patterns = {kind: F.lit(pattern) for kind, pattern in PII_PATTERNS.items()}
    is_candidate = F.col("text").rlike(_PII_PREFILTER_PATTERN)
    if terms := sorted(filter(None, protected_terms), key=len, reverse=True):
        patterns["protected"] = _build_word_pattern(F.lit(terms))
        is_candidate |= F.regexp_like("text", patterns["protected"])
    texts = (
        corpus.filter(is_candidate).groupBy("text").agg(F.count("*").alias("copies"))
    )
    texts = materialise(texts.withColumn("key", content_digest("text")))

    kind, match = F.col("kind"), F.col("match")
    digits = F.regexp_replace(match, "[^0-9]", "")
    is_valid = (
        F.when(
            kind == "ip",
            F.forall(
                F.split(match, r"\."), lambda octet: octet.rlike(_IP_OCTET_PATTERN)
            ),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(14, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )
    normalised = F.when(kind.isin("card", "phone"), digits).otherwise(F.lower(match))
    # Hex-encode the digest: array_distinct hashes strings but compares binary values pairwise.
    entity = F.hex(content_digest(F.concat(kind, normalised)))
    mention = F.struct("kind", "start", "end", entity.alias("entity"))
    valid_matches = _find_pattern_matches(texts, patterns).filter(is_valid)
    mentions_by_text = valid_matches.groupBy("key").agg(
        F.collect_list(mention).alias("mentions")
    )
    return materialise(texts.join(mentions_by_text, "key"))


def _find_pattern_matches(texts: DataFrame, patterns: dict[str, Column]) -> DataFrame:
    """Return ``key``, ``kind``, ``match``, ``start`` and ``end`` for every match of each pattern.

    Offsets are computed as a running sum of the lengths of the matches and the gaps between them.
    """
    match_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", pattern, 0).alias("match"),
            F.transform(F.split("text", pattern), lambda gap: F.length(gap)).alias(
                "gap"
            ),
        )
        for kind, pattern in patterns.items()
    ]
    matches = (
        texts.select("key", F.inline(F.array(*match_structs)))
        .select(
            "key",
            "kind",
            F.posexplode(F.arrays_zip("match", "gap")).alias("number", "step"),
        )
        .select("key", "kind", "number", "step.*")
        .filter(F.col("match").isNotNull())
    )
    running_window = Window.partitionBy("key", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("match")).over(running_window).cast("int")
    return matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("match")
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), to_luhn_value
    )
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _find_revealing_terms(
    corpus: DataFrame, texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each revealing ``term`` per text, with one original ``word`` and its ``replacement``.

    A form (term or stem) co-occurs with an entity in at most ``entity_docs`` of the N documents. It
    cannot reach the threshold if it is in more than ``entity_docs * (N / entity_docs) ** (1 - threshold)``
    documents, so those pairs are pruned before counting.
    """

    def stem(term: Column) -> Column:
        truncated = F.concat(F.substring(term, 1, policy.stem_chars), F.lit("…"))
        return F.when(F.length(term) > policy.stem_chars, truncated).otherwise(term)

    def explode_forms(words: Column) -> Column:
        terms = F.transform(F.array_distinct(words), lambda word: F.lower(word))
        terms_and_stems = _evaluate_once(
            terms, lambda terms: F.array_union(terms, F.transform(terms, stem))
        )
        return F.explode(terms_and_stems).alias("form")

    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    doc_frequencies = (
        corpus.select(explode_forms(words))
        .groupBy("form")
        .agg(F.count("*").alias("form_docs"))
    )

    inverse_frequency = F.lit(corpus.count()) / F.col("entity_docs")
    max_docs = (
        F.col("entity_docs")
        * F.pow(inverse_frequency, 1.0 - policy.threshold)
        * _TOLERANCE_FACTOR
    )
    entities = _deduplicate_entities(texts)
    # Prune common forms with each text's highest bound before joining them to every entity.
    text_bounds = entities.groupBy("key").agg(F.max(max_docs).alias("most_docs"))
    text_forms = (
        repartition_for_compute(texts.join(text_bounds, "key"), "key")
        .select("key", "most_docs", F.explode(F.array_distinct(words)).alias("word"))
        .select("*", explode_forms(F.array("word")))
    )
    rare_forms = _salted_inner_join(
        text_forms, doc_frequencies, ["form"], salt_by="key"
    ).filter("form_docs <= most_docs")
    pairs = rare_forms.drop("most_docs").join(entities, "key")
    pairs = materialise(pairs.filter(F.col("form_docs") <= max_docs))
    cooccurrences = (
        pairs.drop("word")
        .distinct()
        .groupBy("entity", "entity_docs", "form", "form_docs")
        .agg(F.sum("copies").alias("both_docs"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
    )

    disclosure = 1 + F.try_divide(
        F.log(F.col("both_docs") / F.col("form_docs")), F.log(inverse_frequency)
    )
    revealing_pairs = materialise(
        cooccurrences.filter(disclosure >= policy.threshold).select("entity", "form")
    )
    revealing_words = _salted_inner_join(
        pairs, revealing_pairs, ["entity", "form"], salt_by="key"
    )

    term = F.col("term")
    revealing_forms = F.col("forms")
    replacement = F.when(
        F.array_contains(revealing_forms, stem(term)), REDACTION_PLACEHOLDER
    ).otherwise(stem(term))
    return materialise(
        revealing_words.groupBy("key", F.lower("word").alias("term"))
        .agg(F.min("word").alias("word"), F.collect_set("form").alias("forms"))
        .filter(F.array_contains(revealing_forms, term))
        .select("key", "term", "word", replacement.alias("replacement"))
    )


def _salted_inner_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_by: str
) -> DataFrame:
    """Inner join with salting, so that frequent words or entities do not cause skew."""

    def get_lookup_columns(match: Column) -> dict[str, Column]:
        return {name: match[name] for name in lookup.columns}

    joined = join_lookup(
        df,
        lookup,
        {key: F.col(key) for key in keys},
        get_lookup_columns,
        F.col(salt_by),
    )
    return joined.dropna(subset=keys)


def _deduplicate_entities(texts: DataFrame) -> DataFrame:
    """Return each text's ``key`` and ``copies`` per ``entity``, with its total ``entity_docs``.

    Entities in exactly the same texts are revealed by the same terms, so only one is kept. The keys
    are digests, so their sum fingerprints a set of texts without collecting it into one row.
    """
    entity = F.explode(F.array_distinct("mentions.entity")).alias("entity")
    text_entities = texts.select("key", "copies", entity)
    key_halves = [F.conv(F.hex(F.substring("key", pos, 8)), 16, 10) for pos in (1, 9)]
    fingerprint = F.array(*(F.sum(half.cast("decimal(28, 0)")) for half in key_halves))
    representatives = (
        text_entities.groupBy("entity")
        .agg(F.sum("copies").alias("entity_docs"), fingerprint.alias("text_set"))
        .groupBy("text_set", "entity_docs")
        .agg(F.min("entity").alias("entity"))
    )
    return materialise(
        _salted_inner_join(
            text_entities, representatives.drop("text_set"), ["entity"], salt_by="key"
        )
    )


def _find_term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Find all spans of a text's revealing terms. The regex only prefilters rows for the join."""
    term_pattern = F.when(
        F.count("*") <= _MAX_REGEX_ALTERNATIVES,
        _build_word_pattern(F.collect_list("word")),
    )
    patterns = terms.groupBy("key").agg(
        term_pattern.otherwise(_WORD_PATTERN).alias("pattern")
    )
    matches = _find_pattern_matches(
        texts.join(patterns, "key"), {"term": F.col("pattern")}
    )
    term_matches = matches.withColumn("term", F.lower("match")).join(
        terms, ["key", "term"]
    )
    return term_matches.select("key", "kind", "start", "end", "replacement")


def _replace_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each text's ``key``, sorted ``spans``, and ``text`` with the replacements applied."""
    span_window = Window.partitionBy("key").orderBy("start", "order")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "order", "end", "kind", "replacement", "covered")
    spans_by_text = (
        spans.withColumn(
            "order", F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind"))
        )
        .withColumn("covered", F.zeroifnull(prev_max_end))
        .filter("kind != 'term' OR end > covered")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(span)).alias("spans"),
            F.max("end").alias("last_end"),
        )
    )

    def apply_replacements(slice_text: Callable[[Column, Column], Column]) -> Column:
        def build_segment(span: Column) -> Column:
            segment = F.concat(
                slice_text(span["covered"], span["start"]), span["replacement"]
            )
            return F.when(span["end"] > span["covered"], segment)

        tail = slice_text(F.col("last_end"), F.octet_length("text"))
        return F.concat(F.array_join(F.transform("spans", build_segment), ""), tail)

    def select_output_fields(span: Column) -> Column:
        return F.struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "replacement"))
        )

    return materialise(
        texts.join(spans_by_text, "key").select(
            "key",
            _with_text_slicer(F.col("text"), apply_replacements).alias("text"),
            F.transform("spans", select_output_fields).alias("spans"),
        )
    )


def _build_word_pattern(words: Column) -> Column:
    """Build a case-insensitive regex that matches any of ``words`` as a whole word."""
    escaped = F.transform(
        words, lambda word: F.regexp_replace(word, r"\p{Punct}", r"\\$0")
    )
    return F.format_string(
        f"(?iu)(?<!{_LETTER})(?:%s)(?!{_LETTER})", F.array_join(escaped, "|")
    )


def _with_text_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func`` with a function that slices the text between two code point offsets.

    Each substring of a string scans it from the start. With fixed-width UTF-32, any number of
    slices costs a single pass.
    """

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        chunk = F.substring(
            encoded, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), chunk), "UTF-32")

    return _evaluate_once(
        F.encode(text, "UTF-32"),
        lambda encoded: func(lambda a, b: slice_utf32(encoded, a, b)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), func)[0]
