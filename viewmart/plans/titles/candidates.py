"""Generate candidate (title, catalog name) pairs for the title matcher to score.

A name is a candidate if its words, in any order, match a word n-gram of the title, which handles
tags and reordered words, or if its character trigrams are similar, which handles misspellings. A
name with a parenthesized qualifier is matched both with and without the qualifier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    explode,
    regexp_replace,
    sort_array,
)

from viewmart.functions.evaluation import evaluate_once
from viewmart.functions.text import words
from viewmart.operators.similarity import similar_pairs
from viewmart.operators.skew import skew_join, repartition_across_cores
from viewmart.sources.scratch import materialize

_SIMILARITY_THRESHOLD = 0.45
_PAIR_COLUMNS = ("game_title", "game_name")


def candidate_names(titles: DataFrame, games: DataFrame) -> DataFrame:
    """Return the distinct candidate pairs of ``game_title`` and ``game_name``."""
    titles = titles.select(
        "game_title", evaluate_once(words("game_title")).alias("words")
    )
    base_name = regexp_replace("game_name", r"(?<=\S)\s*\([^()]*\)", " ")
    name_variants = explode(array_distinct(array(words("game_name"), words(base_name))))
    names = materialize(
        games.select("game_name").distinct().withColumn("words", name_variants), "names"
    )
    pairs = _candidates_by_words(titles, names).union(
        _candidates_by_trigrams(titles, names)
    )
    return materialize(
        repartition_across_cores(pairs, *_PAIR_COLUMNS).distinct(), "candidate-names"
    )


def _candidates_by_words(titles: DataFrame, names: DataFrame) -> DataFrame:
    name_lengths = names.selectExpr("collect_set(size(words))").scalar()
    title_ngrams = (
        titles.withColumn("span", explode(name_lengths))
        .filter("span BETWEEN 1 AND size(words)")
        .selectExpr("*", "explode(sequence(1, size(words) - span + 1)) AS start")
        .select("game_title", _bag_of_words_key(F.slice("words", "start", "span")))
    )
    # Force a sort-merge join: Spark estimates only one n-gram per title and might broadcast them.
    name_keys = names.select("game_name", _bag_of_words_key("words")).hint("merge")
    return skew_join(title_ngrams, name_keys, "bag").select(*_PAIR_COLUMNS)


def _candidates_by_trigrams(titles: DataFrame, names: DataFrame) -> DataFrame:
    text = concat_ws("", "words").alias("text")
    titles = titles.select("game_title", text)
    names = names.select("game_name", text)
    return (
        similar_pairs(titles, names, _SIMILARITY_THRESHOLD)
        .join(titles.withColumnRenamed("text", "left_text"), "left_text")
        .join(names.withColumnRenamed("text", "right_text"), "right_text")
        .select(*_PAIR_COLUMNS)
    )


def _bag_of_words_key(tokens: Column | str) -> Column:
    """Build an order-independent join key from an array of words."""
    return concat_ws(" ", sort_array(tokens)).alias("bag")
