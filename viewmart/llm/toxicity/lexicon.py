"""Learn a weighted lexicon of toxic terms from labelled texts, and score its matches in a text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    greatest,
    left,
    length,
    lit,
    log1p,
    make_valid_utf8,
    when,
)

from viewmart.llm.arrays import flag_changes, find_group_indices
from viewmart.llm.texts import Texts, iter_block_slices, rebatch_by_size
from viewmart.llm.toxicity.context import CONTEXT_CHARS, abuse_factor
from viewmart.llm.toxicity.matching import FuzzyLexicon, split_words
from viewmart.operators.skew import skew_join
from viewmart.sources.scratch import materialize

MAX_TERM_LENGTH = 40

# Candidate thresholds: the number of toxic texts containing a word, and their share of all texts
# containing it.
_MIN_DOC_FREQUENCY = 3
_MIN_PRECISION = 0.6
# Counts are also pooled by stem, since each word form may be too rare to evaluate alone.
_STEM_LENGTH = 5
_MIN_STEM_DOC_FREQUENCY = 8
# Minimum mean attribution of a term across the toxic texts that contain it.
_MIN_ATTRIBUTION = 0.05
_COUNT_BATCH_BYTES = 1 << 21


class Lexicon(NamedTuple):
    """Weighted toxic terms, plus an allowlist of benign words that fuzzy-match them."""

    weights: dict[str, float]
    ordinary: tuple[str, ...] = ()

    def evidence(self, text: Column) -> Column:
        """Return a struct of a text's word count (``words``) and its lexicon match scores.

        ``exact`` and ``misspelled`` sum the term weights, scaled by the context of each match.
        """

        def compute_evidence(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = FuzzyLexicon(list(self.weights))
            for column in columns:
                for rows in iter_block_slices(column):
                    yield self._weigh(automaton, column[rows]).to_struct_array()

        return_type = "words long, exact double, misspelled double"
        return arrow_udf(compute_evidence, return_type)(make_valid_utf8(text))

    def _weigh(self, automaton: FuzzyLexicon, column: pa.Array) -> pa.RecordBatch:
        words = split_words(column)
        vocabulary, word_ids = words.spellings().distinct()
        term_ids, edits = automaton.match(vocabulary)
        is_allowlisted = pc.is_in(
            vocabulary.to_arrow(), pa.array(self.ordinary, pa.binary())
        )
        hits = np.flatnonzero(((term_ids >= 0) & ~np.asarray(is_allowlisted))[word_ids])

        rows = find_group_indices(words.offsets, hits)
        starts = words.starts[hits]
        ends = words.ends[hits]
        window_starts = np.maximum(starts - CONTEXT_CHARS, words.texts.offsets[rows])
        window_ends = np.minimum(ends + CONTEXT_CHARS, words.texts.offsets[rows + 1])
        windows = (
            _decode_texts(words.texts.cut(*span))
            for span in ((window_starts, starts), (ends, window_ends))
        )
        factors = np.fromiter(map(abuse_factor, *windows), float)

        weights = np.fromiter(self.weights.values(), float)[term_ids[word_ids[hits]]]
        edits = edits[word_ids[hits]]
        hit_scores = {
            "exact": weights * factors * (edits == 0),
            "misspelled": weights * factors * (edits > 0) / np.maximum(edits, 1),
        }
        sums = {
            name: np.bincount(rows, scores, len(column)) * 1.0
            for name, scores in hit_scores.items()
        }
        return pa.record_batch({"words": words.counts, **sums})


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn a lexicon from ``doc_id``, ``text``, boolean ``toxic`` and near-duplicate groups.

    Each row describes its group with ``component_id``, ``members`` (its size) and ``toxic_rate``.
    Each toxic text splits one unit of attribution among its candidate words, so many rare words
    get little each and are excluded. Each group counts once in a word's mean attribution.
    """
    counts = materialize(_count_groups_per_word(examples), "word-counts")
    precision = expr("toxic / (toxic + clean + 1)")
    stemmed = counts.withColumn("stem", left("word", lit(_STEM_LENGTH)))
    stem_weights = (
        stemmed.groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(col("toxic") >= _MIN_STEM_DOC_FREQUENCY)
        .select("stem", precision.alias("stem_weight"))
    )
    word_weight = when(col("toxic") >= _MIN_DOC_FREQUENCY, precision)
    candidates = (
        skew_join(stemmed.filter("toxic > clean"), stem_weights, "stem", "left")
        .withColumn("weight", greatest(word_weight, "stem_weight"))
        .filter(col("weight") >= _MIN_PRECISION)
    )
    raw_attribution = col("uses") * col("weight") * log1p("toxic")
    term_frequencies = _compute_term_frequencies(
        examples.filter("toxic").select("doc_id", "members", "text")
    )
    total = expr("sum(blame / members)")
    terms = (
        skew_join(term_frequencies, candidates, "word")
        .withColumn(
            "blame",
            raw_attribution / F.sum(raw_attribution).over(Window.partitionBy("doc_id")),
        )
        .groupBy("word", "weight")
        .agg(
            F.round(total, 6).alias("total"),
            (total / expr("sum(1 / members)")).alias("share"),
        )
        .filter(col("share") >= _MIN_ATTRIBUTION)
        .orderBy(desc("total"), "word")
    )
    weights = {row["word"]: row["weight"] for row in terms.collect()}
    benign_words = counts.filter("clean_texts > 1 AND clean >= toxic")
    allowlist = _filter_fuzzy_matches(benign_words, list(weights)).orderBy(
        desc("clean"), "word"
    )
    return Lexicon(weights, tuple(row["word"] for row in allowlist.collect()))


def _decode_texts(texts: Texts) -> list[str]:
    return [text.decode(errors="ignore") for text in texts.to_arrow().to_pylist()]


def _count_word_occurrences(
    block: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's vocabulary, and the row, word id and count of each (text, word) pair."""
    words = split_words(block["text"])
    vocabulary, word_ids = words.spellings().distinct()
    pair_keys = np.sort(np.repeat(np.arange(len(block)) << 32, words.counts) | word_ids)
    run_starts = np.flatnonzero(flag_changes(pair_keys))
    rows, pair_word_ids = np.divmod(pair_keys[run_starts], 1 << 32)
    counts = np.diff(run_starts, append=len(pair_keys))
    return vocabulary.to_arrow().cast(pa.string()), rows, pair_word_ids, counts


def _count_groups_per_word(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` groups, and the ``clean_texts``, containing each ``word``.

    Each member of a near-duplicate group normally has weight ``1 / members``. A word that
    separates the group's toxic and clean members is not just duplicated content, so its weight is
    the difference between its own toxic rate and the group's, if that is larger.
    """
    singleton_counts = _count_texts_per_word(
        examples.filter("members = 1").select("text", "toxic")
    )
    group_cols = ("component_id", "members", "toxic_rate")
    weight_expr = "greatest(1 / members, abs(toxic / (toxic + clean) - toxic_rate))"
    duplicate_counts = (
        _compute_term_frequencies(
            examples.filter("members > 1").select(*group_cols, "toxic", "text")
        )
        .groupBy("word", *group_cols)
        .agg(expr("count_if(toxic) AS toxic"), expr("count_if(NOT toxic) AS clean"))
        .selectExpr("word", f"toxic * {weight_expr}", f"clean * {weight_expr}", "clean")
    )
    counts = singleton_counts.withColumn("clean_texts", col("clean")).union(
        duplicate_counts
    )
    sums = (
        F.round(F.sum(name), 9).alias(name)
        for name in ("toxic", "clean", "clean_texts")
    )
    return counts.filter(length("word") <= MAX_TERM_LENGTH).groupBy("word").agg(*sums)


def _count_texts_per_word(examples: DataFrame) -> DataFrame:
    """Return per-block partial counts of ``toxic`` and ``clean`` texts containing each ``word``."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, size=_COUNT_BATCH_BYTES):
            vocabulary, rows, word_ids, _ = _count_word_occurrences(block)
            is_toxic = np.asarray(block["toxic"])[rows]
            yield pa.record_batch(
                {
                    "word": vocabulary,
                    "toxic": np.bincount(word_ids[is_toxic], minlength=len(vocabulary)),
                    "clean": np.bincount(
                        word_ids[~is_toxic], minlength=len(vocabulary)
                    ),
                }
            )

    return examples.mapInArrow(count_texts, "word string, toxic long, clean long")


def _compute_term_frequencies(examples: DataFrame) -> DataFrame:
    """Explode ``text`` into each distinct ``word`` and its count (``uses``), keeping other columns."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches):
            vocabulary, rows, word_ids, counts = _count_word_occurrences(block)
            passthrough = block.drop_columns("text").take(rows)
            yield passthrough.append_column(
                "word", vocabulary.take(word_ids)
            ).append_column("uses", counts)

    passthrough_ddl = examples.drop("text").schema.toDDL()
    return examples.mapInArrow(
        count_terms, f"{passthrough_ddl}, word string, uses long"
    )


def _filter_fuzzy_matches(words: DataFrame, terms: list[str]) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = FuzzyLexicon(terms)
        for batch in batches:
            yield batch.filter(automaton.match(Texts.of(batch["word"])).terms >= 0)

    return words.mapInArrow(filter_batches, words.schema)
