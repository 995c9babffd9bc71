"""Exact token counts for a byte-pair encoding (BPE) tokenizer, without materializing the tokens."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loadaudit.llm.rows import pack_rows, text_or_empty, unpack_rows
from loadaudit.llm.tasks import make_batch_udf

# Cap the tokenizer file size because the vocabulary is broadcast.
MAX_TOKENIZER_BYTES = 64 * 2**20

_SLICE_BYTES = 4 * 2**20
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_CHUNK_LENGTH = 40

# Model and token options that affect token counts but are not implemented.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Pre-tokenization patterns for word-level and byte-level tokenizers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Printable Latin characters. All are in NFC form and classified the same in every Unicode version.
_PLAIN_CHARACTERS = "".join(
    map(chr, [ord("\n"), *range(0x20, 0x7F), *range(0xA1, 0x130), *range(0x131, 0x180)])
)
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_BYTE_SYMBOLS = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], range(0x100, 0x200)))
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:], "big")
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text under a BPE ``tokenizer.json``.

    No start or end tokens, truncation or padding are applied, and a special token in the text counts
    as one token. Null text is treated as empty. Every row is counted, including duplicates, without
    a shuffle. Raises ``ValueError`` if the tokenizer uses unsupported options.
    """
    path = Path(tokenizer_path)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(json.loads(path.read_bytes()))
    )

    def count_tokens(texts: pa.Array) -> np.ndarray:
        return counter.value.count_all(texts)

    return unpack_rows(
        pack_rows(docs, n_tokens=make_batch_udf(count_tokens, "long")(text_or_empty())),
        "n_tokens",
    )


def count_bpe_tokens(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of symbols left after applying all BPE merges. Mutates ``symbols``.

    Adjacent pairs are stored in a min-heap ordered by rank, then position. The symbols form a linked
    list, so each merge only checks its two new pairs, giving O(n log n) time for n symbols.
    """
    num_symbols, get_rank = len(symbols), ranks.get
    pair_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The empty string never merges. It is the sentinel for both ends and marks removed symbols.
    symbols.append("")
    next_indices = list(range(1, num_symbols + 2))
    prev_indices = list(range(-1, num_symbols))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        num_merges += 1
        before = prev_indices[left]
        after = next_indices[right]
        next_indices[left], prev_indices[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return num_symbols - num_merges


class TokenCounter:
    """Counts tokens using a tokenizer's merge ranks and pre-tokenization rules."""

    def __init__(self, spec: dict):
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported = [
            option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            option
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[option] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Only plain BPE is supported, not {model['type']} with options {unsupported}"
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model["end_of_word_suffix"] or ""
        self._alphabet = {
            token
            for token in model["vocab"]
            if len(token.removesuffix(self._word_end)) == 1
        }
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._plain_words = _pattern_for_plain_text(spec)
        self._plain = frozenset(_PLAIN_CHARACTERS).difference(
            token[0] for token in special_tokens
        )
        self._lowers = {"type": "Lowercase"} in _get_stage_steps(
            spec["normalizer"], "normalizers"
        )
        empty_model = model | {"vocab": {}, "merges": []}
        self._word_rules = json.dumps(spec | {"added_tokens": [], "model": empty_model})

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, deduplicating chunks to avoid repeated work."""
        counts = [np.empty(0, np.int64)]
        for data, text_bounds in _iter_byte_slices(texts):
            chunk_bounds = (
                _chunk_bounds(data, text_bounds)
                if self._plain_words
                else np.unique(text_bounds)
            )
            chunks = pa.LargeStringArray.from_buffers(
                len(chunk_bounds) - 1, pa.py_buffer(chunk_bounds), pa.py_buffer(data)
            )
            encoded = chunks.dictionary_encode()
            chunk_counts = np.fromiter(
                map(self._count_chunk, encoded.dictionary.to_numpy(False)), np.int64
            )
            cumulative_counts = np.concatenate(
                [[0], chunk_counts[encoded.indices.to_numpy()].cumsum()]
            )
            counts.append(
                np.diff(cumulative_counts[chunk_bounds.searchsorted(text_bounds)])
            )
        return np.concatenate(counts)

    def count(self, text: str) -> int:
        normalizer, pre_tokenizer = self._steps
        parts = self._specials.split(text)
        total = len(parts) - 1
        for part in parts:
            normalized = normalizer.normalize_str(part) if normalizer else part
            words = (
                pre_tokenizer.pre_tokenize_str(normalized)
                if pre_tokenizer
                else [(normalized, None)]
            )
            total += sum(self._count_word(word) for word, _ in words)
        return total

    def _count_chunk(self, chunk: str) -> int:
        """Count a chunk's tokens. Short plain chunks, the bulk of most corpora, bypass the tokenizer."""
        if len(chunk) > _MAX_CACHED_CHUNK_LENGTH:
            return self.count(chunk)
        if self._plain_words and self._plain.issuperset(chunk):
            words = self._plain_words.findall(chunk.lower() if self._lowers else chunk)
            return sum(map(self._count_plain_word, words))
        return self._count_short_text(chunk)

    def _count_word(self, word: str) -> int:
        symbols = [*word[:-1], word[-1:] + self._word_end]
        if not self._alphabet.issuperset(symbols):
            symbols = [symbol for symbol in symbols if symbol in self._alphabet]
        return count_bpe_tokens(symbols, self._ranks)

    @cached_property
    def _count_plain_word(self) -> Callable[[str], int]:
        def count(word: str) -> int:
            return self._count_word(
                word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            )

        return lru_cache(_WORD_CACHE_SIZE)(count)

    @cached_property
    def _count_short_text(self) -> Callable[[str], int]:
        return lru_cache(_WORD_CACHE_SIZE // 4)(self.count)

    @cached_property
    def _steps(self):
        """The tokenizer's normalizer and pre-tokenizer, loaded without its vocabulary."""
        tokenizer = Tokenizer.from_str(self._word_rules)
        return tokenizer.normalizer, tokenizer.pre_tokenizer


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _pattern_for_plain_text(spec: dict) -> re.Pattern | None:
    """Return the word regex for ``_PLAIN_CHARACTERS`` text, or None if the tokenizer is non-standard.

    No standard step looks across the start of a whitespace run, so texts can safely be split there.
    """
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    match _get_stage_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = _BYTE_PATTERN
        case [
            split,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            split == word_split
        ):
            pattern = _WORD_PATTERN
            safe_normalizers.append(
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
            )
        case _:
            return None
    has_whitespace = any(
        re.search(r"\s", token["content"]) for token in spec["added_tokens"]
    )
    if has_whitespace or any(
        step not in safe_normalizers
        for step in _get_stage_steps(spec["normalizer"], "normalizers")
    ):
        return None
    letters, numbers = (
        "".join(filter(predicate, _PLAIN_CHARACTERS))
        for predicate in (str.isalpha, str.isnumeric)
    )
    return re.compile(pattern.replace(r"\p{L}", letters).replace(r"\p{N}", numbers))


def _iter_byte_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the UTF-8 bytes and boundary offsets of whole texts, a few megabytes at a time."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    content = np.frombuffer(data or b"", np.uint8)
    starts = np.unique(bounds[:-1] // _SLICE_BYTES, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield content[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[
            start
        ]


def _chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or newline that starts a whitespace run."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
