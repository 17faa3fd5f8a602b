"""Executor-side tokenization with `tokenizers`, encoding each distinct text chunk once.

Texts are split only at pre-token boundaries, so concatenating the per-chunk results gives the same
output as tokenizing the whole text.
"""

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    Chunks,
    chunk_texts,
    dictionary_encode_chunks,
    group_by_parent_index,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Larger batches have fewer distinct chunks per byte but use more memory.
BATCH_BYTES = 24 << 20
CHUNKS_PER_CALL = 2000
# In UTF-8, every Unicode whitespace character starts with one of these bytes.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
PUNCTUATION = b".,!?;:"
LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PROBE_TEXT = "It's 12,5 km.  To Orléans!\n\nGo on:\n now, \tor (never)?\n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON, raising ValueError if chunking would change its token ids."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = ChunkTokenizer(tokenizer_json)
    added_tokens = [token.content for token in tokenizer.added]
    probe = PROBE_TEXT + " and  ".join(added_tokens)
    chunks = tokenizer.cut(pa.array([probe]))
    chunked_ids = chunks.joined(tokenizer.ids(chunks.distinct))[0].as_py()
    needs_context = any(
        t.normalized or t.single_word or t.lstrip or t.rstrip for t in tokenizer.added
    )
    if (
        needs_context
        or chunked_ids != tokenizer.library.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{path} does not encode each word independently of its neighbours"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


class ChunkTokenizer:
    """A tokenizer that never truncates, pads or inserts ids. Special tokens are kept intact."""

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.added = list(self.library.get_added_tokens_decoder().values())
        self._specials = {token.content for token in self.added}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Whitespace before a special token is tokenized as if the text ended there.
        special_lead_bytes = bytes(token.encode()[0] for token in self._specials)
        self._starts_word = ~_byte_mask(WHITESPACE_LEAD_BYTES + special_lead_bytes)

    def cut(self, texts: pa.Array) -> Chunks:
        """Split texts before a word's leading space or newline and its trailing punctuation."""
        return chunk_texts(texts, self._chunk_starts)

    def ids(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk."""
        id_lists = [pa.array([], pa.list_(pa.uint32()))]
        for batch in _iter_chunk_batches(chunks):
            encoding = self.library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = pa.array(encoding.ids, pa.uint32())
            id_lists.append(
                group_by_parent_index(np.array(encoding.word_ids), ids, len(batch))
            )
        return pa.concat_arrays(id_lists)

    def pre_tokens(self, chunks: pa.Array) -> Chunks:
        """Normalize each chunk and split it into the pre-tokens passed to the tokenizer's model."""
        translation_table = self._spelling_of_plain_words()
        is_latin_word = re.compile(f" ?[{LATIN_LETTERS}]+").fullmatch

        def split(chunk: str) -> list[str]:
            if translation_table and is_latin_word(chunk):
                return [chunk.translate(translation_table)]
            return self._split(chunk)

        dtype = pa.list_(pa.string())
        arrays = [
            pa.array(list(map(split, batch)), dtype)
            for batch in _iter_chunk_batches(chunks)
        ]
        pre_token_lists = pa.chunked_array(arrays, dtype).combine_chunks()
        return dictionary_encode_chunks(
            pre_token_lists.values, pre_token_lists.offsets.to_numpy()
        )

    def piece_counts(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""
        tokenize = self.library.model.tokenize
        counts = [
            1 if x in self._specials else len(tokenize(x))
            for x in pre_tokens.to_pylist()
        ]
        return pa.array(counts, pa.int64())

    def _split(self, text: str) -> list[str]:
        if text in self._specials:
            return [text]
        if self._special.search(text):
            return list(
                chain.from_iterable(map(self._split, self._special.split(text)))
            )
        if normalizer := self.library.normalizer:
            text = normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _spelling_of_plain_words(self) -> dict[int, str] | None:
        """Return a translation table if Latin words map letter by letter to a single pre-token.

        Most chunks are such words, and `str.translate` is far cheaper than calling the library.
        """
        table = {ord(letter): "".join(self._split(letter)) for letter in LATIN_LETTERS}
        table[ord(" ")] = "".join(self._split(" a")).removesuffix(table[ord("a")])
        probes = (LATIN_LETTERS, f" {LATIN_LETTERS[::-1]}")
        is_valid = all(
            self._split(probe) == [probe.translate(table)] for probe in probes
        )
        return table if is_valid and not any(map(str.isalpha, self._specials)) else None

    def _chunk_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts_word = np.append(self._starts_word[data], False)
        starts_word[offsets] = False
        is_line_break = (data == ord("\n")) & starts_word[1:]
        starts = (data == ord(" ")) & starts_word[1:] | is_line_break
        starts[1:] |= is_line_break[:-1]
        punct_indices = np.flatnonzero(_byte_mask(PUNCTUATION)[data])
        starts[punct_indices] |= _byte_mask(ascii_letters.encode())[
            data[punct_indices - 1]
        ]
        return starts


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _iter_chunk_batches(chunks: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(chunks), CHUNKS_PER_CALL):
        yield chunks[start : start + CHUNKS_PER_CALL].to_pylist()
