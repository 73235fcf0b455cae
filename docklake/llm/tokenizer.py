"""Broadcast a BPE tokenizer from the ``tokenizers`` library to all tasks and apply it word by word.

BPE never merges across pre-token boundaries, so text can be split at those boundaries and each distinct *word* (the
span between two splits) encoded only once. Text is split only where ASCII bytes guarantee a boundary, and the library
itself encodes the words. A word is therefore usually one pre-token and occasionally several, and the token ids match
the library's exactly for any script, any Unicode version and any special token in the text.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from docklake.llm.texts import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    iter_slices,
)

SLICE_BYTES = 2**21
"""Slices are large because their cost depends mostly on the number of distinct words."""

CACHED_WORDS = 2**19
SHORT_WORD_BYTES = 32
"""Only words up to this length are cached or broadcast, which bounds those tables in bytes as well as in rows."""

# Normalizer and pre-tokenizer pipelines for which the split points are known to be pre-token boundaries: byte-level BPE
# that attaches a space to the following word, and BPE over lowercased words with whitespace removed.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_PIPELINES = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)

# Byte classes. A byte in class `_VISIBLE` or higher cannot start whitespace or a special token.
_UNSURE, _SPACE, _BREAK, _VISIBLE, _LETTER, _STOP = range(6)
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"  # In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_PUNCTUATION = ".,;:!?"


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


class DictionaryEncodedWords(NamedTuple):
    """Texts stored as ``codes`` that index ``distinct`` words. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray


class WordCache:
    """A word encoder with an LRU cache of token ids for up to ``capacity`` short words."""

    def __init__(self, tokenizer: Tokenizer, capacity: int) -> None:
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._clock = 0
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._last_used = np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self._words)

    def ids(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each word. ``words`` must not contain duplicates."""
        input_positions = pc.index_in(self._words, words)
        hits = pc.indices_nonzero(input_positions.is_valid()).to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_positions := input_positions.drop_null().to_numpy()] = False
        self._clock += 1
        self._last_used[hits] = self._clock

        uncached_words = words.filter(is_miss)
        token_ids = pa.concat_arrays(
            [self._ids.take(hits), *self._encode(uncached_words)]
        )
        is_short = pc.less_equal(pc.binary_length(uncached_words), SHORT_WORD_BYTES)
        self._remember(
            uncached_words.filter(is_short), token_ids[len(hits) :].filter(is_short)
        )
        return token_ids.take(
            np.argsort(np.concatenate([hit_positions, np.flatnonzero(is_miss)]))
        )

    def _encode(self, words: pa.BinaryArray) -> Iterator[pa.ListArray]:
        for word_slice in iter_slices(words):
            strings = [
                word.decode(errors="replace") for word in words[word_slice].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

    def _remember(self, words: pa.BinaryArray, token_ids: pa.ListArray) -> None:
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, token_ids])
        self._last_used = np.pad(
            self._last_used, (0, len(words)), constant_values=self._clock
        )
        if len(self) > self._capacity:
            retained_indices = np.argsort(self._last_used, kind="stable")[
                len(self) - self._capacity * 3 // 4 :
            ]
            self._words, self._ids = self._words.take(retained_indices), self._ids.take(
                retained_indices
            )
            self._last_used = self._last_used[retained_indices]


class BroadcastTokenizer:
    """Loads and broadcasts a tokenizer file, so executors need no local copy. Truncation and padding are disabled."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _validate_word_boundaries(config, path)
        self._kinds = _build_byte_class_table(
            [token["content"] for token in config["added_tokens"]]
        )
        token_ids = [
            *config["model"]["vocab"].values(),
            *(token["id"] for token in config["added_tokens"]),
        ]
        self.smallest_id_type = np.min_scalar_type(max(token_ids))
        self._shared = spark.sparkContext.broadcast({"text": config_json})

    @property
    def library(self) -> Tokenizer:
        """The underlying `Tokenizer`, built once per Python worker because broadcast values persist across tasks."""
        state = self._shared.value
        if "library" not in state:
            state["library"] = Tokenizer.from_str(state["text"])
            state["library"].no_truncation()
            state["library"].no_padding()
        return state["library"]

    def worker_cache(self, capacity: int = CACHED_WORDS) -> WordCache:
        """Return the cache reused across tasks on this Python worker. Losing it affects only performance."""
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each task runs on a single core.
        return self._shared.value.setdefault(
            ("cache", capacity), WordCache(self.library, capacity)
        )

    def split(self, texts: pa.Array) -> DictionaryEncodedWords:
        """Split texts into dictionary-encoded words. Null texts produce no words."""
        data, text_offsets = get_bytes_and_offsets(texts.fill_null(""))
        byte_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        current_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        is_last_break = (current_class == _BREAK) & (next_class >= _VISIBLE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(current_class)] = is_last_break | (
            (current_class == _SPACE) & (next_class >= _VISIBLE)
        )
        is_boundary[1 : len(data)] |= is_last_break | (
            (current_class == _LETTER) & (next_class == _STOP)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        return DictionaryEncodedWords(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def count_short_words(
        self, texts: pa.Array, previous_counts: pa.Table | None = None
    ) -> pa.Table:
        """Return the ``count`` of each short ``word`` in ``texts``, merged with ``previous_counts`` if given."""
        partial_counts = [] if previous_counts is None else [previous_counts]
        for text_slice in iter_slices(texts, SLICE_BYTES):
            words = self.split(texts[text_slice])
            word_counts = pa.table(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )
            partial_counts.append(
                word_counts.filter(
                    pc.binary_length(pc.field("word")) <= SHORT_WORD_BYTES
                )
            )
        word_counts = pa.concat_tables(partial_counts)
        words = word_counts["word"].combine_chunks().dictionary_encode()
        total_counts = np.bincount(
            words.indices.to_numpy(), word_counts["count"].to_numpy()
        )
        return pa.table(
            {"word": words.dictionary, "count": total_counts.astype(np.int64)}
        )


def concatenate_ids(
    token_ids: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Look up ``codes`` in ``token_ids`` and concatenate the results for each segment defined by ``offsets``."""
    ids_per_word = token_ids.take(codes)
    return to_list_array(ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets])


def _build_byte_class_table(special_tokens: list[str]) -> bytes:
    byte_classes = np.full(256, _VISIBLE, np.uint8)
    byte_classes[: ord(" ")] = _UNSURE
    byte_classes[[byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
    for byte_values, byte_class in (
        (b" ", _SPACE),
        (b"\t\n\v\f\r", _BREAK),
        (_PUNCTUATION.encode(), _STOP),
    ):
        byte_classes[list(byte_values)] = byte_class
    byte_classes[
        [*_SPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
    ] = _UNSURE
    return byte_classes.tobytes()


def _validate_word_boundaries(config: dict, path: str) -> None:
    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        steps = component.get(steps_key, [component]) if component else []
        return [
            {name: value for name, value in step.items() if name != "trim_offsets"}
            for step in steps
        ]

    def may_cross_boundary(token: dict) -> bool:
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        is_normalized = token["normalized"] and config["normalizer"]
        return bool(
            is_context_dependent
            or is_normalized
            or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
        )

    pipeline = get_steps(config["normalizer"], "normalizers") + get_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    is_plain_bpe = config["model"]["type"] == "BPE" and not config["model"].get(
        "dropout"
    )
    if (
        pipeline not in _SUPPORTED_PIPELINES
        or not is_plain_bpe
        or any(map(may_cross_boundary, config["added_tokens"]))
    ):
        raise ValueError(
            f"{path} cannot be applied word by word: its way of splitting text is not a supported one"
        )
