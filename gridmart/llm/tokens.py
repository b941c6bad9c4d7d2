"""Tokenization of documents into pieces that fit a model's context window."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from gridmart.llm import arrays
from gridmart.llm.arrays import Batches
from gridmart.llm.expressions import text_or_empty
from gridmart.llm.frames import broadcast

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# A worker clears its word cache once it exceeds this size.
WORD_CACHE_BYTES = 64_000_000

_TEXT_BATCH_SIZE = 256

# Simple words (letters plus at most one trailing punctuation mark) are concatenated and tokenized
# in groups of _WORDS_PER_TEXT.
_PUNCTUATION = ".,;:!?"
_WORDS_PER_TEXT = 64


class Encoder:
    """Encodes text using a ``tokenizers`` tokenizer file. Only the driver needs the file.

    A tokenizer that drops whitespace gives a word the same ids regardless of context. ``by_word``
    takes advantage of this: each worker tokenizes a word once and caches the result.
    """

    def __init__(
        self, path: str, by_word: bool = False, cache_bytes: int = WORD_CACHE_BYTES
    ):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._cache_bytes = cache_bytes
        self._known: list[pa.RecordBatch] = []
        if by_word and not _drops_whitespace(Tokenizer.from_str(self._definition)):
            raise ValueError(
                f"{path} encodes white space, so it can't be applied word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, without special tokens, and each text's bounds."""
        if not self._by_word:
            ids, bounds = arrays.flatten_lists(self._tokenized(texts))
            return ids.to_numpy(), bounds
        words = arrays.split_words(texts)
        ids, bounds = arrays.flatten_lists(
            self._looked_up(words.vocabulary).take(words.codes)
        )
        return ids.to_numpy(), bounds[words.bounds]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray | None:
        """A boolean mask of the token ids that end a word.

        None if the tokenizer has no end-of-word suffix or does not treat each punctuation mark as
        a separate word.
        """
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        probes = self._tokenized(
            pa.array([f"a{mark}" for mark in _PUNCTUATION])
        ).to_pylist()
        return mask if all(mask[ids].sum() == 2 for ids in probes) else None

    def _tokenized(self, texts: pa.Array) -> pa.ListArray:
        ids, sizes = [np.empty(0, ID_TYPE)], []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = (
                texts[start : start + _TEXT_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), ID_TYPE))
            sizes.extend(map(len, batch_ids))
        return pa.ListArray.from_arrays(
            arrays.sizes_to_bounds(np.array(sizes)), np.concatenate(ids)
        )

    def _tokenized_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Tokenizing simple words in groups halves the runtime.

        Each group is split at its end-of-word tokens. A run of letters produces at least one such
        token, as does a punctuation mark. A group with more than that minimum is ambiguous, so its
        words are tokenized individually.
        """
        if (ends_word := self._ends_word) is None:
            return self._tokenized(words)
        simple_indices = np.flatnonzero(
            pc.match_substring_regex(words, rf"^\pL+[{_PUNCTUATION}]?$")
        )
        simple_words = words.take(simple_indices).cast(pa.string())
        expected_ends = 1 + np.asarray(
            pc.not_equal(simple_words, pc.ascii_rtrim(simple_words, _PUNCTUATION))
        )
        group_bounds = np.append(
            np.arange(0, len(simple_indices), _WORDS_PER_TEXT), len(simple_indices)
        )
        group_tokens = self._tokenized(
            pc.binary_join(pa.ListArray.from_arrays(group_bounds, simple_words), " ")
        )

        ids, bounds = arrays.flatten_lists(group_tokens)
        actual_ends = np.diff(arrays.sizes_to_bounds(ends_word[ids.to_numpy()])[bounds])
        is_unambiguous = actual_ends == np.diff(
            arrays.sizes_to_bounds(expected_ends)[group_bounds]
        )
        ids = group_tokens.filter(is_unambiguous).flatten()
        is_resolved = is_unambiguous.repeat(np.diff(group_bounds))
        split_points = np.append(0, np.flatnonzero(ends_word[ids.to_numpy()]) + 1)
        resolved_ids = pa.ListArray.from_arrays(
            split_points[arrays.sizes_to_bounds(expected_ends[is_resolved])], ids
        )

        fallback_indices = np.delete(np.arange(len(words)), simple_indices[is_resolved])
        all_ids = pa.concat_arrays(
            [resolved_ids, self._tokenized(words.take(fallback_indices))]
        )
        return all_ids.take(
            np.argsort(
                np.append(simple_indices[is_resolved], fallback_indices), kind="stable"
            )
        )

    def _looked_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, tokenizing only cache misses. Words must be distinct."""
        if sum(batch.nbytes for batch in self._known) > self._cache_bytes:
            self._known.clear()
        cached_words = pa.chunked_array(
            [batch["word"] for batch in self._known], words.type
        )
        word_indices = (
            pc.index_in(cached_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        self._known.append(
            pa.record_batch(
                {"word": new_words, "ids": self._tokenized_words(new_words)}
            )
        )
        return pa.concat_arrays([batch["ids"] for batch in self._known]).take(
            cache_indices
        )


def tokenize_into_pieces(
    docs_df: DataFrame,
    encoder: Encoder,
    eos_id: int,
    window: int = 2048,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of up to ``window`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length``, the document's
    ``doc_tokens``, and the ``ids`` as bytes of ``ID_TYPE``. A null or empty text yields only
    ``eos_id``. Duplicate rows each produce their own pieces. Other columns are dropped unless
    listed in ``keep``.
    """
    broadcast_encoder = broadcast(docs_df.sparkSession, encoder)
    texts_df = docs_df.select(
        *dict.fromkeys(["doc_id", *keep]), text_or_empty().alias("text")
    )
    piece_schema = StructType.fromDDL(
        "start long, length long, doc_tokens long, ids binary"
    )
    schema = StructType([*texts_df.drop("text").schema, *piece_schema])

    def tokenize_batches(batches: Batches) -> Batches:
        for chunk in arrays.iter_text_chunks(batches):
            ids, bounds = broadcast_encoder.value.encode(chunk["text"])
            ids, doc_lengths = (
                np.insert(ids, bounds[1:], eos_id).astype(ID_TYPE),
                np.diff(bounds) + 1,
            )
            piece_counts = -(-doc_lengths // window)
            row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = (
                np.arange(len(row_indices))
                - arrays.sizes_to_bounds(piece_counts)[row_indices]
            ) * window
            lengths = np.minimum(doc_lengths[row_indices] - starts, window)
            pieces = [
                piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
            ]
            passthrough_columns = chunk.drop_columns("text").take(row_indices).columns
            yield pa.record_batch(
                [
                    *passthrough_columns,
                    starts,
                    lengths,
                    doc_lengths[row_indices],
                    pieces,
                ],
                schema.names,
            )

    return texts_df.mapInArrow(tokenize_batches, schema)


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode(" One  two,\n3 ") == encode("One") + encode("two,") + encode("3")
