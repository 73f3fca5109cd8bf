"""Rule-based licence detection over whole sentences, implemented as a single JVM projection with no shuffle.

Each text is encoded as a sequence of sentence IDs, with 0 for unknown sentences. Rules are matched against that
sequence in order and consume the sentences they match, so a shorter notice nested in a longer one is not reported.
A sentence that only mentions a licence is treated as unknown and matches no rule.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.llm.frames import text_or_empty
from quaydesk.llm.licence_rules import RULES, Rule

_END_PUNCTUATION_PATTERN = r"(?<!\bv)[.!?;:](?=[\s\"')*]|$)"
# A line break can be a sentence boundary or a line wrap within a paragraph, so every text is split both ways.
_SENTENCE_END_PATTERNS = (
    rf"{_END_PUNCTUATION_PATTERN}|\n",
    rf"{_END_PUNCTUATION_PATTERN}|\n[^\w\n]*+(?=\n)",
)

# Rewrite non-prose markers as sentences: copyright lines, licence fields in YAML, JSON or TOML metadata,
# and each term of an SPDX expression.
_SPDX_TAG = "spdx-license-identifier:"
_MARKER_REWRITES = (
    (r"(?m)^[^\w\n]*+copyright[ \t]++(?:\(c\)|©|\d)[^\n]*", "$0."),
    (r"(?m)^[^\w\n]*+licen[cs]e\"?[ \t]*+[:=]", f"{_SPDX_TAG} "),
    (
        rf"((?:{_SPDX_TAG}|\G(?!\A))[ \t(\"]*+[\w.+-]++)\)*+ (?:or|and|with) ",
        f"$1; {_SPDX_TAG} ",
    ),
)
_FIELD_KEYWORD = "licen"

# Normalisation steps for a lowercase sentence, in order. The patterns behave the same in Python and Java.
_NORMALISATION_REWRITES = (
    (r"(?<=[0-9])\.0(?![0-9])", ""),
    (r"v\.? ?(?=[0-9])", " "),
    (r"[^a-z0-9À-῿぀-퟿]+", " "),
    (r"\b(?:the|an?|version|licen[cs]e)\b", ""),
    (r" +", " "),
    (r"^ | $", ""),
    (
        r"^(?:(?:this |these |our |all )?(?:[a-z]+ ){1,2}(?:is|are) )?"
        r"(?:licen[cs]ed|released|distributed|published|provided|(?:made )?available) under (?:terms of )?",
        "licensed under ",
    ),
    (r"^neither name of .* nor names of ", "neither name nor names of "),
    (r"^(?:copyright|c|[0-9]{4}) .*(?=all rights reserved$)", ""),
)
# Keywords that are rare outside licences and are never introduced by a rewrite.
_PREFILTER_KEYWORDS = (
    "under",
    "reserved",
    "spdx",
    "permission",
    "redistribution",
    "gnu",
)


def scan_licences(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the detected ``licences`` in rule order, and the first match's ``licence`` and ``category``.

    A text that is null or declares no licence gets an empty ``licences`` array and null in the other two columns.
    Each row is scanned independently and in full, so null and duplicate IDs need no special handling.
    """
    sentences = sorted(
        {
            normalise(sentence)
            for rule in rules
            for step in rule.steps
            for sentence in step
        }
    )
    sentence_ids = {
        sentence: sentence_id for sentence_id, sentence in enumerate(sentences, 1)
    }
    # Prefilter by keyword to avoid splitting texts that cannot contain the first sentence of any rule.
    keywords = sorted(
        {_FIELD_KEYWORD}
        | {
            _select_keyword(normalise(sentence))
            for rule in rules
            for sentence in rule.steps[0]
        }
    )
    may_match = reduce(
        or_, (F.contains("lowered", F.lit(keyword)) for keyword in keywords)
    )
    rewritten = _apply_rewrites(F.col("lowered"), _MARKER_REWRITES)
    splits = F.array(
        *(F.split(rewritten, pattern) for pattern in _SENTENCE_END_PATTERNS)
    )
    sequence = F.array_join(
        F.transform(splits, lambda split: _encode_sentence_ids(split, sentence_ids)),
        "|",
    )
    return (
        docs.select("doc_id", F.lower(text_or_empty()).alias("lowered"))
        .select("doc_id", F.when(may_match, sequence).alias("sequence"))
        .select(
            "doc_id",
            F.when(
                F.col("sequence").rlike("[1-9]"), _match_rules(rules, sentence_ids)
            ).alias("matches"),
        )
        .selectExpr(
            "doc_id",
            "get(matches, 0).licence AS licence",
            "get(matches, 0).category AS category",
            "coalesce(array_distinct(matches.licence), array()) AS licences",
        )
    )


def normalise(sentence: str) -> str:
    """Lowercase a rule sentence, strip punctuation, articles and holder names, and standardise its phrasing."""
    return reduce(
        lambda text, rewrite: re.sub(*rewrite, text),
        _NORMALISATION_REWRITES,
        sentence.lower(),
    )


def _select_keyword(sentence: str) -> str:
    words = sentence.split()
    return next(
        (keyword for keyword in _PREFILTER_KEYWORDS if keyword in words),
        max(words, key=len),
    )


def _apply_rewrites(text: Column, rewrites: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda text, rewrite: F.regexp_replace(text, *rewrite), rewrites, text
    )


def _encode_sentence_ids(sentences: Column, sentence_ids: dict[str, int]) -> Column:
    """Encode the sentences as a string of IDs, such as ``<0><17><0>``."""
    vocabulary = F.split(F.lit("\n".join(sentence_ids)), "\n")
    normalised = F.transform(
        sentences, lambda sentence: _apply_rewrites(sentence, _NORMALISATION_REWRITES)
    )
    non_empty = F.filter(normalised, lambda sentence: sentence != "")
    ids = F.transform(
        non_empty,
        lambda sentence: F.array_position(vocabulary, sentence).cast("string"),
    )
    return F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))


def _match_rules(rules: Sequence[Rule], sentence_ids: dict[str, int]) -> Column:
    """Return the rules that match the ``sequence`` column, in rule order."""

    def build_pattern(rule: Rule) -> str:
        steps = (
            "|".join(
                sorted({str(sentence_ids[normalise(sentence)]) for sentence in step})
            )
            for step in rule.steps
        )
        return rf"(?:<\d+>){{0,{rule.gap}}}?".join(f"<(?:{step})>" for step in steps)

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(state["rest"], rule["pattern"], F.lit("<0>"))
        matches = F.when(
            remaining != state["rest"], F.array_append(state["found"], rule)
        ).otherwise(state["found"])
        return F.struct(remaining.alias("rest"), matches.alias("found"))

    schema = "array<struct<licence: string, category: string, pattern: string>>"
    records = [
        {
            "licence": rule.licence,
            "category": rule.category,
            "pattern": build_pattern(rule),
        }
        for rule in rules
    ]
    initial = F.struct(
        F.col("sequence").alias("rest"), F.array().cast(schema).alias("found")
    )
    return F.aggregate(
        F.from_json(F.lit(json.dumps(records)), schema),
        initial,
        apply_rule,
        lambda state: state["found"],
    )
