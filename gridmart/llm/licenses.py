"""Licence scans through a positional index of rare words, in SQL functions only.

A first pass counts in how many documents each word of the templates occurs. Each template is then indexed by
its mandatory words of the highest inverse document frequency (IDF), with their positions in it. A document
looks up the indexed words that it holds; every posting says where the template would start. Only starts on
which all of a template's postings agree are checked for the key phrases and scored.

Because the indexed words are mandatory, the index misses no match. Its size depends on the templates alone, and
no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.documents import let, text_or_empty
from gridmart.llm.license_templates import TEMPLATES, Template

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_CATALOG_SCHEMA = "array<struct<label string, base boolean, terms array<struct<word string, key boolean, weight double>>>>"

Terms = list[tuple[str, bool]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    probes: int = 2,
    min_score: float = 0.5,
) -> DataFrame:
    """The licences that each row mentions.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base templates), ``first_word`` and ``last_word`` (their
    smallest and largest start, or null), ``base_labels`` and ``labels`` (sorted, joined by commas), ``score`` and
    ``matches``. A match scores the IDF-weighted share of its template's words that stand in place, and a document
    its best match. ``probes`` words of each template are indexed.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased. A null or empty
    text has no words, no labels and the score 0. Every row is answered by itself, whatever its id.
    """
    terms = [_parse_terms(template) for template in templates]
    idf = compute_idf(docs, sorted({word for own in terms for word, _ in own}))
    catalog = _build_catalog(templates, terms, idf)
    index = _build_postings(terms, idf, probes)

    def matches(words: Column) -> Column:
        agreed = _find_candidate_starts(words, index, len(templates))
        checked = F.transform(
            agreed, lambda start: _match_template(words, start, catalog, len(templates))
        )
        return F.sort_array(
            F.filter(checked, lambda match: match["score"] >= min_score)
        )

    scan = let(
        _tokenize_text(),
        lambda words: F.struct(
            F.size(words).alias("n_words"), matches(words).alias("matches")
        ),
    )
    base = F.filter("matches", lambda match: match["base"])
    return docs.select("doc_id", F.inline(F.array(scan))).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        _format_labels(base).alias("base_labels"),
        _format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        "matches",
    )


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """The smoothed IDF of each given word over all rows."""
    held = F.array_intersect(
        _tokenize_text(), _nested_literal(list(vocabulary), "array<string>")
    )
    # Every row also counts for the empty word, which gives the number of rows in the same pass.
    counts = dict(
        docs.select(F.explode(F.array_append(held, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _tokenize_text() -> Column:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _parse_terms(template: Template) -> Terms:
    """A template's words, each with whether it belongs to a key phrase."""
    parts = re.split(r"[\[\]]", template.text.translate(_LOWER))
    terms = [
        (word, place % 2 == 1)
        for place, part in enumerate(parts)
        for word in re.findall(_WORD_PATTERN, part)
    ]
    if not any(key for _, key in terms):
        raise ValueError(
            f"The template of {template.label} has no key phrase in square brackets"
        )
    return terms


def _build_catalog(
    templates: Sequence[Template], terms: list[Terms], idf: dict[str, float]
) -> Column:
    entries = []
    for template, own in zip(templates, terms):
        total = sum(idf[word] for word, _ in own)
        weighted = [
            {"word": word, "key": key, "weight": idf[word] / total} for word, key in own
        ]
        entries.append(
            {"label": template.label, "base": template.base, "terms": weighted}
        )
    return _nested_literal(entries, _CATALOG_SCHEMA)


def _build_postings(
    terms: list[Terms], idf: dict[str, float], probes: int
) -> list[dict[str, list[dict]]]:
    """Postings by word: first those of every template's rarest key word, then of its second rarest, and so on."""
    index = [defaultdict(list) for _ in range(probes)]
    for number, own in enumerate(terms):
        rarest = sorted(
            (-idf[word], offset, word) for offset, (word, key) in enumerate(own) if key
        )
        for rank, postings in enumerate(index):
            _, offset, word = rarest[rank % len(rarest)]
            postings[word].append({"template": number, "offset": offset})
    return index


def _find_candidate_starts(
    words: Column, index: list[dict[str, list[dict]]], n_templates: int
) -> Column:
    """Where templates may start, as ``start * n_templates + template``: numbers intersect by hashing."""

    def starts(postings: dict[str, list[dict]]) -> Column:
        by_word = _nested_literal(
            postings, "map<string, array<struct<template long, offset long>>>"
        )
        positions = F.array_compact(
            F.transform(words, lambda word, at: F.when(word.isin(*postings), at))
        )

        def implied(at: Column) -> Column:
            return F.transform(
                by_word[words[at]],
                lambda hit: (at - hit["offset"]) * n_templates + hit["template"],
            )

        return F.flatten(F.transform(positions, implied))

    def narrowed(agreed: Column, postings: dict[str, list[dict]]) -> Column:
        return let(
            agreed,
            lambda own: F.when(
                F.size(own) > 0, F.array_intersect(own, starts(postings))
            ).otherwise(own),
        )

    return reduce(narrowed, index[1:], starts(index[0]))


def _match_template(
    words: Column, coded_start: Column, catalog: Column, n_templates: int
) -> Column:
    """The match of a template at one start, or null unless all of its key phrases stand there."""
    number = F.pmod(coded_start, F.lit(n_templates))
    template = catalog[number.cast("int")]
    start = ((coded_start - number) / n_templates).cast("int")
    absent = F.filter(
        template["terms"],
        lambda term, at: ~F.get(words, start + at).eqNullSafe(term["word"]),
    )
    lost = F.aggregate(absent, F.lit(0.0), lambda total, term: total + term["weight"])
    match = F.struct(
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        template["label"].alias("label"),
        template["base"].alias("base"),
        (1 - lost).alias("score"),
    )
    return F.when(~F.exists(absent, lambda term: term["key"]), match)


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def _nested_literal(value: object, data_type: str) -> Column:
    """A nested literal, which the optimiser folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
