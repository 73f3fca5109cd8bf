"""Run a pretrained tokenizer on the executors, once per distinct pre-token instead of once per occurrence.

A tokenizer splits text into pre-tokens and encodes each independently. This module splits only where the bytes
guarantee a pre-token boundary and encodes the segments with the tokenizer's own library, so the token IDs match the
library's exactly. A segment may contain several pre-tokens if its internal boundaries cannot be guaranteed.
"""

import codecs
import json
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quaydesk.llm.arrays import (
    sizes_to_offsets,
    byte_view,
    to_binary_array,
    concat_ranges,
    sum_segments,
)
from quaydesk.llm.pretoken_cache import PretokenCache

_SPACES, _STOPS = b" \t\n\r", b".,;:!?"
# Tokenizer pipeline steps that never depend on context across the boundaries where ``pretokens`` splits.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_PRETOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
)
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Latin and Cyrillic letters that are already NFC-normalized and remain a single character when lowercased.
_PLAIN_WORD_PATTERN = "[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file to the executors."""
    if not path.endswith((".json", ".model")):
        raise ValueError(f"{path} is neither a .json nor a .model file.")
    with open(path, "rb") as file:
        definition = file.read()
    is_json = path.endswith(".json")
    can_cut = is_json and _is_split_safe(json.loads(definition))
    return spark.sparkContext.broadcast(
        {"definition": definition, "is_json": is_json, "can_cut": can_cut}
    )


class Encoder:
    """A tokenizer with a bounded cache of encoded pre-tokens."""

    def __init__(self, definition: bytes, is_json: bool, can_cut: bool):
        if is_json:
            self._encode = _build_json_encoder(definition, can_cut)
        else:
            self._encode = SentencePieceProcessor(model_proto=definition).encode
        self._can_cut = can_cut
        self._cache = PretokenCache()

    @classmethod
    def of_worker(cls, tokenizer: Broadcast) -> "Encoder":
        """Return this worker's encoder, cached in its copy of the broadcast value for reuse across tasks."""
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = cls(**tokenizer.value)
        return tokenizer.value["encoder"]

    def pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Dictionary-encode texts into distinct pre-tokens, pre-token indices and text offsets."""
        data, offsets = byte_view(texts)
        boundaries = (
            _find_safe_boundaries(data)
            if self._can_cut
            else np.zeros(len(data) + 1, bool)
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode_pretokens(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the pre-tokens and each pre-token's offsets."""
        return self._cache.encode(pretokens, self._encode_each)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the texts and each text's offsets. No special tokens are added."""
        pretokens, indices, offsets = self.pretokens(texts)
        ids, id_offsets = self.encode_pretokens(pretokens)
        lengths = np.diff(id_offsets)[indices]
        return ids[concat_ranges(id_offsets[indices], lengths)], sizes_to_offsets(
            sum_segments(lengths, offsets)
        )

    def _encode_each(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._encode(pretoken.decode(errors="replace"))
            for pretoken in pretokens.to_numpy(False).tolist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )


def _build_json_encoder(definition: bytes, can_cut: bool) -> Callable[[str], list[int]]:
    """Build the library's encode function. A plain word is one pre-token, so it takes a fast path to the model."""
    tokenizer = Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    drops_spaces = _WORD_SPLIT in _get_pretokenizers(config)
    lowercases = {"type": "Lowercase"} in _get_normalizers(config)
    word_pattern = re.compile(
        rf"[ \n]?({_PLAIN_WORD_PATTERN})"
        if drops_spaces
        else f"( ?{_PLAIN_WORD_PATTERN})"
    )
    model = tokenizer.model
    alphabet = _build_byte_alphabet()

    def encode(text: str) -> list[int]:
        if can_cut and (match := word_pattern.fullmatch(text)):
            word = match[1].lower() if lowercases else match[1]
            return [
                token.id
                for token in model.tokenize(
                    codecs.charmap_decode(word.encode(), None, alphabet)[0]
                )
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


def _build_byte_alphabet() -> str:
    """Build the byte-level vocabulary alphabet: visible characters map to themselves, other bytes to U+0100 and up."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    )


def _get_pretokenizers(definition: dict) -> list[dict]:
    step = definition.get("pre_tokenizer")
    return step.get("pretokenizers", [step]) if step else []


def _get_normalizers(definition: dict) -> list[dict]:
    step = definition.get("normalizer")
    return step.get("normalizers", [step]) if step else []


def _is_split_safe(definition: dict) -> bool:
    """Return whether splitting is known to preserve this tokenizer's IDs. If not, texts are encoded whole."""
    return (
        _get_pretokenizers(definition) in _LOCAL_PRETOKENIZERS
        and all(step in _LOCAL_NORMALIZERS for step in _get_normalizers(definition))
        and not any(
            token["content"].isalpha()
            or set(token["content"].encode()) & set(_SPACES + _STOPS)
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in definition.get("added_tokens", [])
        )
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points: whitespace after non-whitespace, and punctuation after a Latin-1 letter."""
    candidates = np.flatnonzero(data < ord("@"))
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    current = data[candidates]
    previous = padded[candidates + 2]
    # In UTF-8, non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    after_space = (
        (previous <= ord(" "))
        | (padded[candidates + 1] == 0xC2)
        | (padded[candidates] - 0xE1 < 3)
    )
    # Lead byte C3 covers accented letters, but also the multiplication and division signs, which end in 97 and B7.
    after_letter = ((previous | 0x20) - ord("a") < 26) | (
        padded[candidates + 1] == 0xC3
    ) & ((previous | 0x20) != 0xB7)
    is_space, is_punctuation = (
        np.isin(np.arange(256), list(chars))[current] for chars in (_SPACES, _STOPS)
    )
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[candidates] = is_space & ~after_space | is_punctuation & after_letter
    return boundaries
