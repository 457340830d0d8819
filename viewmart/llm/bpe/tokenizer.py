"""BPE encoding and decoding as column expressions.

The automaton is compiled once and broadcast; its size depends only on the vocabulary. Rows are
processed without a shuffle, and each distinct word is encoded once per block of texts.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from viewmart.llm.arrays import counts_to_offsets, concat_ranges
from viewmart.llm.bpe.automaton import Automaton, compile_merges
from viewmart.llm.bpe.splitting import find_word_offsets
from viewmart.llm.texts import Texts, to_list_array, iter_block_slices

DEFAULT_VOCAB_FILE = "byte_bpe_50k.json"

# Bytes stored as-is in a vocabulary file. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_ENCODE_BATCH_BYTES = 1 << 20
_DECODE_BATCH_ROWS = 128


class Vocabulary(NamedTuple):
    """A compiled automaton and the lookup tables between its arcs, token ids and token bytes."""

    automaton: Automaton
    arc_ids: np.ndarray
    labels: pa.Array
    reserved: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load and compile a byte-level BPE file in the ``tokenizers`` library's JSON format."""
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(unprintable, start=0x100))

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        automaton, arc_labels = compile_merges(
            [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        )
        id_by_label = {
            to_bytes(token): token_id for token, token_id in model["vocab"].items()
        }
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        label_by_id = {
            token_id: label
            for label, token_id in [*id_by_label.items(), *special_tokens.items()]
        }
        labels = pa.array(
            [label_by_id.get(token_id, b"") for token_id in range(max(label_by_id) + 1)]
        )
        return cls(
            automaton,
            np.array([id_by_label[label] for label in arc_labels], np.int32),
            labels,
            special_tokens,
        )

    def encode(self, column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        word_offsets = find_word_offsets(texts, list(self.reserved))
        unique_words, inverse = Texts(texts.data, word_offsets).distinct()
        arcs, offsets = self.automaton.paths(unique_words)
        starts = offsets[:-1].copy()
        counts = np.diff(offsets)

        special_tokens = pa.array(list(self.reserved), pa.binary())
        special_idx = (
            pc.index_in(unique_words.to_arrow(), special_tokens)
            .fill_null(-1)
            .to_numpy()
        )
        starts[special_idx >= 0], counts[special_idx >= 0] = (
            len(arcs) + special_idx[special_idx >= 0],
            1,
        )
        ids = np.append(
            self.arc_ids[arcs], np.array(list(self.reserved.values()), np.int32)
        )

        counts = counts[inverse]
        text_offsets = counts_to_offsets(counts)[
            np.searchsorted(word_offsets, texts.offsets)
        ]
        return to_list_array(ids[concat_ranges(starts[inverse], counts)], text_offsets)

    def decode(self, column: pa.Array) -> pa.Array:
        ids = column.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self.labels))
        tokens = Texts.of(self.labels.take(pa.array(ids, mask=is_unknown)))
        counts = pc.list_value_length(column).fill_null(0).to_numpy()
        texts = (
            Texts(tokens.data, tokens.offsets[counts_to_offsets(counts)])
            .to_arrow()
            .to_pylist()
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class Tokenizer:
    """Byte-level BPE tokenizer for a Spark session.

    Each method maps one column to another, so every row gets its own result regardless of the other
    columns. It does not truncate, pad or add special tokens.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Load a vocabulary file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)
        automaton, *rest = Vocabulary.read(path)
        self._tables = spark.sparkContext.broadcast((tuple(automaton), *rest))

    def encode(self, text: Column) -> Column:
        """Encode text, including special tokens, as ids. Null or empty text gives an empty array."""

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._vocabulary().encode, _iter_text_blocks(batches))

        return arrow_udf(encode, "array<int>")(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = self._vocabulary()
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                    yield vocabulary.decode(batch[start : start + _DECODE_BATCH_ROWS])

        return arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in a single UDF, returning a struct of ``token_ids`` and ``decoded``."""

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = self._vocabulary()
            for ids in map(vocabulary.encode, _iter_text_blocks(batches)):
                fields = {"token_ids": ids, "decoded": vocabulary.decode(ids)}
                yield pa.record_batch(fields).to_struct_array()

        schema = "token_ids array<int>, decoded string"
        return arrow_udf(round_trip, schema)(make_valid_utf8(text))

    def _vocabulary(self) -> Vocabulary:
        automaton, *rest = self._tables.value
        return Vocabulary(Automaton(*automaton), *rest)


def _iter_text_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_block_slices(batch, _ENCODE_BATCH_BYTES)
    )


def _check_supported(config: dict) -> None:
    """Raise ``ValueError`` if the config sets an unsupported option that would change the ids."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without normalising is supported")
