"""Redact personal identifiers (PII) from texts, along with the terms that could disclose them.

Each distinct identifier is a protected entity e with information content -log p(e). A term t
discloses PMI(e; t) = log(p(e, t) / (p(e) p(t))) of that (Sánchez and Batet, 2016), where p is the
fraction of all documents and p(e, t) is the fraction containing both, at any distance. A term that
reaches the disclosure threshold is generalised, or removed if its generalisation also reaches it.

Only documents that contain an identifier are modified, and most others skip the shuffle.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    inline,
    struct,
)

from callrank.frames import Store, scratch_space, scratch_table
from callrank.functions.sql import named_columns
from callrank.llm.chunks import arrow_schema, chunked_udf, map_texts, normalise_text
from callrank.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    canonical_entity,
    find_identifiers,
)
from callrank.llm.row_keys import bloom_might_contain, row_key
from callrank.llm.words import Words

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_EXPOSURE_SCHEMA = "terms array<string>, entities array<struct<entity: string, attached: array<string>>>"
_WORD = re.compile(r"[^\W_]+")
_REMOVED = "[REMOVED]"
_STEM_CHARS = 2


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term discloses an entity.

    Attributes:
        max_disclosure: The fraction of an entity's information content at or above which a term is
            redacted. At 1, only terms that never occur without the entity are redacted.
        min_contexts: The minimum number of distinct contexts in which a term must co-occur with the
            entity. A context is a document's set of words plus the subset attached to the entity.
            A single co-occurrence, however often duplicated, is not evidence of an association.
        adjacent: The number of words on each side of an identifier that count as attached to it,
            such as a name in a signature. Words anywhere in the text that appear in the local part
            of an e-mail address are also attached. Attached terms need only one context.
        taxonomy: Maps lower-case terms to broader ones, such as a town to its country. Other terms
            generalise to their first two characters and an ellipsis. It is sent to every task.
    """

    max_disclosure: float = 0.9
    min_contexts: int = 3
    adjacent: int = 3
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def broader(self, terms: pa.Array) -> pa.Array:
        """Return each term's generalisation, in brackets so it cannot collide with a real word."""
        keys = pa.array(self.taxonomy.keys(), pa.string())
        values = pa.array(self.taxonomy.values(), pa.string())
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, _STEM_CHARS), "…", ""
        )
        mapped_terms = values.take(pc.index_in(terms, value_set=keys))
        return pc.binary_join_element_wise(
            "[", pc.coalesce(mapped_terms, stems), "]", ""
        )


class _ParsedText:
    """A text's identifiers, and its remaining words in lower-case and generalised form."""

    def __init__(self, text: str, policy: DisclosurePolicy):
        self._text, self._policy = text, policy
        self._identifiers = find_identifiers(text)
        blanks = [
            (span, " " * (span.end - span.start)) for span in _merged(self._identifiers)
        ]
        words = list(_WORD.finditer(_apply_replacements(text, blanks)))
        self._spans = [Span("term", *word.span()) for word in words]
        terms = pc.utf8_lower(pa.array([word[0] for word in words], pa.string()))
        self._terms = terms.to_pylist()
        self._broader = dict(zip(self._terms, policy.broader(terms).to_pylist()))

    def _around(self, identifier: Span, window: int) -> list[str]:
        index = bisect_left(self._spans, identifier.start, key=lambda span: span.start)
        return self._terms[max(0, index - window) : index + window]

    def _spelt_in(self, identifier: Span) -> list[str]:
        local_part = self._text[identifier.start : identifier.end].rpartition("@")[0]
        return [
            word for word in _WORD.findall(local_part.lower()) if word in self._broader
        ]

    def _with_broader(self, terms: set[str]) -> list[str]:
        return sorted(terms | {self._broader[term] for term in terms})

    def exposure(self) -> tuple[list[str], list[tuple[str, list[str]]]]:
        """Return all terms, and each entity with its attached terms, including generalisations."""
        attached = defaultdict(set)
        for span in self._identifiers:
            span_terms = self._around(span, self._policy.adjacent) + self._spelt_in(
                span
            )
            attached[canonical_entity(self._text, span)].update(span_terms)
        entities = [
            (entity, self._with_broader(terms)) for entity, terms in attached.items()
        ]
        return self._with_broader(set(self._terms)), entities

    def sanitised(self, revealing_terms: set[str]) -> tuple[str, list[Span]]:
        """Redact identifiers and revealing terms, returning the text and their original spans."""
        terms = [
            (
                span,
                (
                    _REMOVED
                    if self._broader[term] in revealing_terms
                    else self._broader[term]
                ),
            )
            for span, term in zip(self._spans, self._terms)
            if term in revealing_terms
        ]
        masks = [
            (span, f"[{span.kind.upper()}]") for span in _merged(self._identifiers)
        ]
        return _apply_replacements(self._text, masks + terms), self._identifiers + [
            span for span, _ in terms
        ]


def _merged(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the kind of the first."""
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def _apply_replacements(text: str, replacements: list[tuple[Span, str]]) -> str:
    parts, cursor = [], 0
    for span, replacement in sorted(replacements, key=lambda pair: pair[0].start):
        parts += [text[cursor : span.start], replacement]
        cursor = span.end
    return "".join([*parts, text[cursor:]])


def _extract_contexts(
    docs: DataFrame, policy: DisclosurePolicy, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return contexts (one row per document and `entity`) and a `wording`-to-`terms` lookup table.

    A context holds its `attached` terms but only a digest (`wording`) of the full term set, so a
    document with a long list of addresses isn't stored and shuffled once per address.
    """

    def extract(texts: pa.Array) -> list:
        prefilter_matches = pc.match_substring_regex(
            texts, PREFILTER_PATTERN
        ).to_pylist()
        return [
            (
                _ParsedText(texts[i].as_py(), policy).exposure()
                if is_candidate
                else ([], [])
            )
            for i, is_candidate in enumerate(prefilter_matches)
        ]

    pii_docs = store(
        docs.select(
            row_key(),
            chunked_udf(extract, _EXPOSURE_SCHEMA)(normalise_text()).alias("found"),
        )
        .filter("size(found.entities) > 0")
        .selectExpr(
            "row_key", "found.*", "unhex(sha2(to_json(found.terms), 256)) AS wording"
        )
    )
    contexts = pii_docs.select("row_key", "wording", inline("entities"))
    return store(contexts), store(
        pii_docs.select("wording", "terms").dropDuplicates(["wording"])
    )


def _get_candidate_terms(contexts: DataFrame, term_sets: DataFrame) -> DataFrame:
    """Explode contexts by `term`: all terms if the entity `recurs`, else only attached terms."""
    non_recurring = contexts.filter("recurs IS NULL").withColumn(
        "terms", col("attached")
    )
    # Term arrays are far larger in memory than on disk, so they must not be broadcast.
    recurring = contexts.filter("recurs").join(term_sets.hint("merge"), "wording")
    return (
        recurring.unionByName(non_recurring)
        .withColumn("term", explode("terms"))
        .drop("terms")
    )


def _count_co_occurrences(
    contexts: DataFrame, term_sets: DataFrame, policy: DisclosurePolicy, store: Store
) -> DataFrame:
    """Count the documents containing each (`entity`, `term`) pair with evidence of association.

    Aggregates are materialised before joining so adaptive query execution can split skewed keys.
    """
    counts = store(contexts.groupBy("entity", "wording", "attached").count())
    recurs = f"count(*) >= {min(2, policy.min_contexts)}"
    entities = counts.groupBy("entity").agg(
        *named_columns(n_entity="sum(count)", recurs=recurs)
    )
    has_evidence = (
        f"count(*) >= {policy.min_contexts} OR any(array_contains(attached, term))"
    )
    flagged_contexts = store(
        counts.join(store(entities.filter("recurs")), "entity", "left")
    )
    return (
        _get_candidate_terms(flagged_contexts, term_sets)
        .groupBy(
            "entity",
            "term",
            "recurs",
            *named_columns(n_entity="coalesce(n_entity, count)"),
        )
        .agg(*named_columns(n_both="sum(count)", is_evident=has_evidence))
        .filter("is_evident")
    )


def _compute_disclosure_scores(
    docs: DataFrame,
    contexts: DataFrame,
    term_sets: DataFrame,
    policy: DisclosurePolicy,
    store: Store,
) -> DataFrame:
    def count_documents(texts: pa.Array) -> dict:
        words = Words.split(texts, str.isalnum).lowered()
        generalised = words.renamed(policy.broader(words.vocabulary))
        return {
            "term": pa.concat_arrays([words.vocabulary, generalised.vocabulary]),
            "n": np.concatenate(
                [words.document_frequencies(), generalised.document_frequencies()]
            ),
        }

    co_occurrences = store(_count_co_occurrences(contexts, term_sets, policy, store))
    terms = map_texts(docs, count_documents, "term string, n long")
    terms = terms.filter(bloom_might_contain(co_occurrences, "term"))
    inverse_freq = f"({docs.count()}D / n_entity)"
    disclosure = f"try_divide(ln(n_both / n_term * {inverse_freq}), ln({inverse_freq}))"
    return (
        co_occurrences.join(
            store(terms.groupBy("term").agg(F.sum("n").alias("n_term"))), "term"
        )
        .selectExpr("entity", "term", "recurs", f"{disclosure} AS disclosure")
        .filter(col("disclosure") >= policy.max_disclosure)
    )


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the (`entity`, `term`) pairs whose `disclosure` reaches the policy's threshold.

    An entity that occurs in every document carries no information, so no term reveals it.
    """
    with scratch_space(docs.sparkSession) as store:
        contexts, term_sets = _extract_contexts(docs, policy, store)
        return scratch_table(
            _compute_disclosure_scores(docs, contexts, term_sets, policy, store).drop(
                "recurs"
            )
        )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact identifiers and revealing terms from the full `text` of each document.

    Each identifier is replaced by its kind, such as `[EMAIL]`. A term that reveals one of a
    document's entities is generalised or removed throughout that document. Texts without
    identifiers, including null and empty ones, are unchanged. The output has one row per input row,
    regardless of `doc_id`.

    Returns:
        `row` (a struct of all input columns), `sanitised`, and `spans` with the `kind`, `start` and
        `end` of every redaction: identifiers in `find_identifiers` order, followed by terms.
    """

    @arrow_udf(f"sanitised string, spans {_SPANS_SCHEMA}")
    def redact(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, term_lists in batches:
            results = [
                _ParsedText(text.as_py(), policy).sanitised(set(terms.as_py() or ()))
                for text, terms in zip(texts, term_lists)
            ]
            yield pa.array(results, result_type)

    result_type = pa.struct(arrow_schema(f"sanitised string, spans {_SPANS_SCHEMA}"))
    with scratch_space(docs.sparkSession) as store:
        contexts, term_sets = _extract_contexts(docs, policy, store)
        disclosures = store(
            _compute_disclosure_scores(docs, contexts, term_sets, policy, store)
        )
        recurring = store(
            disclosures.filter("recurs").select("entity", "recurs").distinct()
        )
        revealing_terms = scratch_table(
            _get_candidate_terms(
                store(contexts.join(recurring, "entity", "left")), term_sets
            )
            .join(disclosures, ["entity", "term"])
            .groupBy("row_key")
            .agg(collect_set("term").alias("revealing"))
        )
        might_have_pii = bloom_might_contain(contexts)
    rows = docs.select(row_key(), struct("*").alias("row"))
    redacted = (
        rows.filter(might_have_pii)
        .join(revealing_terms, "row_key", "left")
        .select("row", redact(normalise_text("row.text"), "revealing").alias("result"))
        .select("row", "result.*")
        .withColumn("sanitised", expr("if(size(spans) = 0, row.text, sanitised)"))
    )
    unchanged = rows.filter(~might_have_pii).select(
        "row", "row.text", array().cast(_SPANS_SCHEMA)
    )
    return redacted.union(unchanged)
