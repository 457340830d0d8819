"""Feature engineering for the title matcher's (title, catalog name) pairs.

Features include similarity metrics and the words that appear on only one side. These words let the
model learn that "speedrun" is a tag on the same game, while "remastered" or "2" is another game.
"""

from pyspark.sql import DataFrame

from viewmart.functions.text import words
from viewmart.operators.classifier import with_features

_WORD_HASH_BUCKETS = 1 << 12
_NUMERAL_PATTERN = "^([0-9]+|i{2,3}|iv|vi{0,3}|ix|x)$"


def _unmatched_words_sql(side: str, other_side: str) -> str:
    """Build SQL for the words in ``side`` with no substring or fuzzy match in ``other_side``."""
    substring_match = f"length(word) > 3 AND contains({other_side}_text, word)"
    within_edit_distance = (
        "levenshtein(word, near) <= greatest(length(word), length(near)) div 3"
    )
    fuzzy_match = f"exists({other_side}_words, near -> {within_edit_distance})"
    return f"filter({side}_words, word -> NOT ({substring_match} OR {fuzzy_match}))"


# Intermediate comparisons of each side's words and text (its words joined without a separator).
_COMPARISON_EXPRS = {
    "edits": "levenshtein(title_text, name_text)",
    "shared_grams": """size(filter(
        sequence(1, greatest(length(name_text) - 2, 1)),
        start -> name_text <> '' AND contains(title_text, substr(name_text, start, 3))
    ))""",
    "title_numerals": f"filter(title_words, word -> word RLIKE '{_NUMERAL_PATTERN}')",
    "name_numerals": f"filter(name_words, word -> word RLIKE '{_NUMERAL_PATTERN}')",
    "extra": _unmatched_words_sql("title", "name"),
    "missing": _unmatched_words_sql("name", "title"),
}

# Numeric features derived from the comparisons, all in the range [0, 1].
_FEATURE_EXPRS = {
    "name_covered": "shared_grams / greatest(length(name_text) - 2, 1)",
    "title_covered": "least(shared_grams / greatest(length(title_text) - 2, 1), 1)",
    "edit_likeness": "1 - edits / greatest(length(title_text), length(name_text), 1)",
    "edit_closeness": "1 / (1 + edits)",
    "same_words": "double(sort_array(title_words) = sort_array(name_words))",
    "same_numerals": "double(sort_array(title_numerals) = sort_array(name_numerals))",
    "has_extra": "double(size(extra) > 0)",
    "has_missing": "double(size(missing) > 0)",
    "extra_share": "size(extra) / greatest(size(title_words), 1)",
    "missing_share": "size(missing) / greatest(size(name_words), 1)",
}


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add a ``features`` column derived only from ``game_title`` and ``game_name``."""
    text_exprs = (
        f"concat_ws('', {side}_words) AS {side}_text" for side in ("title", "name")
    )
    raw_features = (
        pairs.withColumns(
            {"title_words": words("game_title"), "name_words": words("game_name")}
        )
        .selectExpr("*", *text_exprs)
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in _COMPARISON_EXPRS.items())
        )
        .selectExpr(
            *pairs.columns,
            *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items()),
            "extra || transform(missing, word -> '-' || word) AS odd_words",
        )
    )
    featurized = with_features(
        raw_features, list(_FEATURE_EXPRS), "odd_words", _WORD_HASH_BUCKETS
    )
    return featurized.select(*pairs.columns, "features")
