"""Sentence-based license detection (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalized and matched against known license sentences.
The resulting sequence of sentence IDs is then matched against ordered rules. Every step is a
row-level expression, so the scan requires no shuffle.
"""

import functools
import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_repeat,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from viewmart.functions.evaluation import evaluate_once
from viewmart.llm.columns import let
from viewmart.llm.licenses.knowledge import (
    CATEGORIES,
    NORMALIZATION_RULES,
    FALLBACK_RULE,
    HINT_WORDS,
    KEYWORDS,
    QUALIFIERS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# ID for a sentence that contains a legal keyword but matches no known pattern.
UNKNOWN = "unknown"

# Split on terminal punctuation (except the "v." of a version) or on a line that is blank apart from
# comment markers. A single newline is not a boundary, since license notices are line-wrapped.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)[\"')]*+\s|\n[ \t\r#*/;-]*+\n"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Detect the licenses declared in each document's ``text``.

    Returns one row per input row with its ``doc_id``, the ordered IDs of its legal ``sentences``,
    its sorted ``licenses``, and their most restrictive ``category``. Ordinary prose between license
    sentences is skipped; an unknown legal sentence breaks the sequence.

    Null or empty text yields no sentences. The category is null if no license is found. Rows are
    processed independently, including those with null or duplicate IDs. Other columns are ignored.
    """
    sentence_ids = evaluate_once(let(lower("text"), _identify_sentences))
    sentences_df = documents.select("doc_id", sentence_ids.alias("sentences"))
    matched_rules = when(
        size("sentences") > 0, _apply_rules(col("sentences"))
    ).otherwise(array())
    categories = array(*map(lit, CATEGORIES))
    return sentences_df.withColumn("matched", evaluate_once(matched_rules)).select(
        "doc_id",
        "sentences",
        sort_array(array_distinct("matched.license")).alias("licenses"),
        get(categories, array_max("matched.level")).alias("category"),
    )


def normalize_sentence(sentence: Column) -> Column:
    """Strip punctuation and comment markers from a lowercase sentence and standardize spellings."""
    normalized = regexp_replace(
        replace(sentence, lit("©"), lit(" copyright ")), r"[\W_]+", " "
    )
    for pattern, replacement in NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return trim(normalized)


def _contains_any(text: Column, phrases: tuple[str, ...]) -> Column:
    conditions = (
        (
            text.rlike(phrase.replace(" ", r"[\W_]+"))
            if " " in phrase
            else text.contains(phrase)
        )
        for phrase in phrases
    )
    return functools.reduce(operator.or_, conditions)


def _is_worth_a_look(text: Column) -> Column:
    """Prefilter text by keyword and hint word. This only saves work and never drops a match."""
    return _contains_any(text, (*HINT_WORDS, *KEYWORDS))


def _identify_sentences(text: Column) -> Column:
    candidate_sentences = F.filter(split(text, _SENTENCE_END_PATTERN), _is_worth_a_look)
    sentence_ids = flatten(transform(candidate_sentences, _classify_sentence))
    return when(_is_worth_a_look(text), sentence_ids).otherwise(array())


def _classify_sentence(sentence: Column) -> Column:
    """Return the matched sentence IDs, ``[UNKNOWN]`` for other legal text, or ``[]`` for prose."""

    def resolve_ids(known_ids: Column) -> Column:
        has_non_qualifier = exists(
            known_ids, lambda sentence_id: ~sentence_id.isin(*QUALIFIERS)
        )
        sentence_ids = when(size(known_ids) > 0, known_ids).otherwise(lit([UNKNOWN]))
        return when(
            has_non_qualifier | _contains_any(sentence, KEYWORDS), sentence_ids
        ).otherwise(array())

    return let(let(normalize_sentence(sentence), _match_known_sentences), resolve_ids)


def _match_known_sentences(sentence: Column) -> Column:
    """Return matching sentence IDs by position. Several can match if periods are missing."""
    positions = [
        struct(
            regexp_instr(sentence, lit(pattern)).alias("place"),
            lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
    ]
    return sort_array(F.filter(array(*positions), lambda x: x["place"] > 0))["name"]


def _apply_rules(sentences: Column) -> Column:
    """Return the matching rules. Each match consumes its sentences, so later rules skip them."""

    def rule_to_struct(rule: LicenseRule) -> Column:
        pattern_parts = [
            f"(?:<{re.escape(sentence_id.rstrip('?'))}>){'?' * sentence_id.endswith('?')}"
            for sentence_id in rule.sentences.split()
        ]
        return struct(
            lit(rule.license).alias("license"),
            lit(CATEGORIES.index(rule.category)).alias("level"),
            lit(f"<{rule.sentences.split()[0]}>").alias("opening"),
            lit("".join(pattern_parts)).alias("pattern"),
            lit(rule is FALLBACK_RULE).alias("is_fallback"),
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = state["left"]
        matched = state["matched"]
        is_eligible = remaining.contains(rule["opening"]) & (
            ~rule["is_fallback"] | (size(matched) == 0)
        )
        next_state = struct(
            regexp_replace(remaining, rule["pattern"], lit("<>")).alias("left"),
            array_append(matched, rule).alias("matched"),
        )
        return when(
            is_eligible & regexp(remaining, rule["pattern"]), next_state
        ).otherwise(state)

    sequence = concat(lit("<"), array_join(sentences, "><"), lit(">"))
    empty_matches = array_repeat(rule_to_struct(FALLBACK_RULE), 0)
    initial_state = struct(sequence.alias("left"), empty_matches.alias("matched"))
    return aggregate(
        array(*map(rule_to_struct, (*RULES, FALLBACK_RULE))), initial_state, apply_rule
    )["matched"]
