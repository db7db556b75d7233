"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oreline.llm.batches import map_batches
from oreline.llm.columns import text_or_empty
from oreline.llm.words import blocks, concat_ranges

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

BLOCK_BYTES = 4 << 20
MAX_REMEMBERED_BYTES = 48 << 20
WORDS_PER_CALL = 256
WORDS_PER_COPY = 1 << 15

# A plain word is a run of Latin-1 letters with an optional trailing punctuation mark. These letters are unaffected by
# Unicode composition, and each has a single lowercase form.
STOPS = ".,;:!?"
PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{STOPS}]?$"
STEM = re.compile("[a-zß-öø-ÿ]+")


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` definition file and the end-of-document token id.

    Set ``drops_white_space`` if encoding a text is equivalent to concatenating the ids of its words, regardless of the
    whitespace between them. Each worker then encodes a word once and caches it, which is several times faster.

    Set ``folds_words`` if the tokenizer also lowercases and passes each run of letters to its model as one pre-token.
    "Rain", "rain," and "rain" then share a cache entry. Neither setting changes the ids of a compatible tokenizer.
    """

    path: str
    end_id: int
    drops_white_space: bool = False
    folds_words: bool = False

    @property
    def encoder(self) -> type[TextEncoder]:
        """The fastest encoder class compatible with the tokenizer."""
        if not self.drops_white_space:
            return TextEncoder
        return NormalizingEncoder if self.folds_words else WordEncoder


class TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        ids_per_text = [
            np.array(
                self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                ID_TYPE,
            )
            for text in texts
        ]
        return np.concatenate(ids_per_text), np.cumsum(
            [len(ids) for ids in ids_per_text]
        )


class WordEncoder(TextEncoder):
    """Encodes distinct words and stores their token ids in a size-limited cache backed by flat arrays."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, ID_TYPE)
        self.bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_ends = _dictionary_encode_words(texts)
        pa.default_memory_pool().release_unused()
        cache_indices = self._look_up(words.dictionary)
        ids, word_offsets = _gather_token_ids(
            self.ids,
            self.bounds[cache_indices],
            self.bounds[cache_indices + 1],
            words.indices.to_numpy(),
        )
        return ids, word_offsets[text_ends]

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses.

        Frequent words tend to be cached early, so the newest entries are evicted first.
        """
        if (
            self.words.nbytes + self.ids.nbytes + self.bounds.nbytes
            > MAX_REMEMBERED_BYTES
        ):
            n_retained = len(self.words) * 3 // 4
            self.words, self.bounds = (
                self.words[:n_retained],
                self.bounds[: n_retained + 1],
            )
            self.ids = self.ids[: self.bounds[-1]]
        match_indices = pc.index_in(self.words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids, bounds = [self.ids], [self.bounds]
        for start in range(0, len(words), WORDS_PER_CALL):
            ids_per_word = self._encode_words(
                words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(ids_per_word), ID_TYPE))
            bounds.append(
                bounds[-1][-1]
                + np.fromiter(accumulate(map(len, ids_per_word)), np.int64)
            )
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.bounds = np.concatenate(ids), np.concatenate(bounds)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word, using a single tokenizer call."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = encoded.ids
        token_ends = [end for _, end in encoded.offsets]
        split_indices = [
            bisect_left(token_ends, end)
            for end in accumulate(len(word) + 1 for word in words)
        ]
        return [ids[start:stop] for start, stop in pairwise([0, *split_indices])]


class NormalizingEncoder(WordEncoder):
    """Lowercases plain words and splits off trailing punctuation before caching. Other words are cached unchanged."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        letters = filter(STEM.fullmatch, map(chr, range(256)))
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.symbols = {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_ends = _dictionary_encode_words(texts)
        distinct_ids, ends = super().encode(_folded(words.dictionary))
        ids, word_offsets = _gather_token_ids(
            distinct_ids, np.append(0, ends[:-1]), ends, words.indices.to_numpy()
        )
        return ids, word_offsets[text_ends]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word.

        Stems need no normalization or pre-tokenization, so they are mapped to the model's alphabet and passed to it
        directly.
        """
        non_stems = [word for word in words if not STEM.fullmatch(word)]
        tokenize = self.tokenizer.model.tokenize
        non_stem_ids = dict(
            zip(non_stems, super()._encode_words(non_stems), strict=True)
        )
        return [
            (
                non_stem_ids[word]
                if word in non_stem_ids
                else [token.id for token in tokenize(word.translate(self.symbols))]
            )
            for word in words
        ]


def _folded(words: pa.Array) -> pa.Array:
    """Lowercase each plain word and insert a space before any trailing punctuation."""
    stems = pc.ascii_rtrim(words, STOPS)
    separated = pc.binary_join_element_wise(
        stems, pc.utf8_slice_codeunits(words, -1), " "
    )
    normalized = pc.utf8_lower(pc.if_else(pc.equal(stems, words), words, separated))
    return pc.if_else(pc.match_substring_regex(words, PLAIN_WORD), normalized, words)


def _gather_token_ids(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated id slices selected by ``word_indices`` and their n + 1 boundary offsets."""
    counts = ends - starts
    bounds = np.zeros(len(word_indices) + 1, np.int64)
    np.cumsum(counts[word_indices], out=bounds[1:])
    gathered = np.empty(bounds[-1], ID_TYPE)
    for offset in range(0, len(word_indices), WORDS_PER_COPY):
        chunk = word_indices[offset : offset + WORDS_PER_COPY]
        gathered[bounds[offset] : bounds[offset + len(chunk)]] = ids[
            concat_ranges(starts[chunk], counts[chunk])
        ]
    return gathered, bounds


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the end offset of each text, counted in words."""
    word_lists = pc.ascii_split_whitespace(texts)
    return (
        word_lists.flatten().cast(pa.string()).dictionary_encode(),
        word_lists.offsets.to_numpy()[1:],
    )


def tokenize_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, max_tokens: int
) -> DataFrame:
    """Tokenize each full ``text``, append the end-of-document token, and split into pieces of up to ``max_tokens``.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    packed as little-endian 32-bit integers. Null or empty text yields only the end token. Every row is a separate
    document, including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty
    output. The vocabulary file is read once and broadcast, and each worker caches its encoder in the broadcast value
    for reuse across tasks.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(vocabulary.path).read_text(encoding="utf-8")}
    )

    def tokenize_block(block: pa.RecordBatch) -> pa.RecordBatch:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = vocabulary.encoder(
                tokenizer_broadcast.value["definition"]
            )
        ids, ends = tokenizer_broadcast.value["encoder"].encode(block["text"])
        ids = np.insert(ids, ends, vocabulary.end_id)
        return _split_into_pieces(
            block["doc_id"], ids, np.diff(ends, prepend=0) + 1, max_tokens
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(tokenize_block, blocks(batches, "text", BLOCK_BYTES))

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    return map_batches(texts_df, tokenize_batches, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_tokens // max_tokens)
    row_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_tokens
    lengths = np.minimum(doc_tokens[row_indices] - starts, max_tokens)
    offsets = np.concatenate(([0], np.cumsum(lengths))) * ID_TYPE.itemsize
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[row_indices],
            "ids": packed_ids.cast(pa.binary()),
        }
    )
