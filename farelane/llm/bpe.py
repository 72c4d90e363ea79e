"""BPE encoding and decoding, with token ids that match the tokenizers library."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

from farelane.llm.arrays import (
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    to_list_array,
)
from farelane.llm.merges import MergeTable
from farelane.llm.pretokens import split_dropping_spaces, split_keeping_spaces
from farelane.llm.tasks import BATCH_BYTES, map_batches, map_texts

# Each distinct word is encoded once per chunk, so processing a whole batch as one chunk saves work.
CHUNK_BYTES = BATCH_BYTES

_DECODE_BATCH_SIZE = 512

# Supported normalizer and pre-tokenizer configs, as serialized in tokenizer files.
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_LEVEL_PRETOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {**_BYTE_LEVEL_PRETOKENIZER, "use_regex": False},
    ],
}
# Code points below U+0300 never compose under NFC, and lowercase the same way in every Unicode version.
_NON_LATIN_PATTERN = re.compile(f"[^\\x00-{chr(0x2FF)}]")


class Tokenizer:
    """A BPE tokenizer loaded from a tokenizers library file. Broadcast size is bounded by the vocabulary (a few MB).

    Supports byte-level tokenizers, and lowercasing tokenizers that use an end-of-word suffix and drop
    whitespace. Other configs are rejected. Special token strings in the input are encoded as those tokens.
    The file's truncation, padding and post-processing settings are ignored.
    """

    def __init__(self, path: str | os.PathLike):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        self._lowers = config["normalizer"] == _LOWERCASE_NORMALIZER
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        byte_chars = _bytes_to_unicode()
        alphabet = byte_chars + [
            char + self._word_end for char in byte_chars if self._word_end
        ]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._table = MergeTable(alphabet, merges)
        self._ids = np.array(
            [model["vocab"][token] for token in self._table.names], np.int32
        )
        self._spellings = self._spell(model["vocab"], byte_chars)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split_texts = [self._special.split(text) for text in texts.to_pylist()]
        ids, offsets = self._encode_plain(
            [segment for parts in split_texts for segment in parts[::2]]
        )
        text_offsets = lengths_to_offsets(
            np.array([len(parts) // 2 + 1 for parts in split_texts])
        )
        follows_special = np.ones(len(offsets), bool)
        follows_special[text_offsets] = False
        special_ids = [
            self._special_ids[token] for parts in split_texts for token in parts[1::2]
        ]
        ids = np.insert(ids, offsets[follows_special], special_ids)
        return to_list_array(ids, (offsets + np.cumsum(follows_special))[text_offsets])

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD, an end-of-word suffix a space."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, byte_offsets = flatten_strings(
            self._spellings.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        texts = unflatten_strings(
            data,
            byte_offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pretokenize = split_dropping_spaces if self._lowers else split_keeping_spaces
        words, word_offsets = pretokenize(
            *flatten_strings(
                pa.array(
                    map(_normalize_lowercase, texts) if self._lowers else texts,
                    pa.large_string(),
                )
            )
        )
        words = words.dictionary_encode()
        data, byte_offsets = flatten_strings(words.dictionary)
        symbols = data.astype(np.int16)
        if self._word_end:
            symbols[byte_offsets[1:] - 1] += 256
        tokens, token_offsets = self._table.encode(symbols, byte_offsets)
        encoded = to_list_array(self._ids[tokens], token_offsets).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_offsets]

    def _spell(self, vocabulary: dict[str, int], byte_chars: list[str]) -> pa.Array:
        """Build the lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {}
        for token, token_id in vocabulary.items():
            is_word_end = self._word_end and token.endswith(self._word_end)
            token_bytes = (
                token.removesuffix(self._word_end)
                .translate(byte_decoder)
                .encode("latin-1", errors="replace")
            )
            id_to_bytes[token_id] = token_bytes + b" " if is_word_end else token_bytes
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for every row, regardless of id, with no shuffle. Null or empty text has no ids."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_texts(
        docs,
        lambda texts: [tokenizer_bc.value.encode(texts)],
        "ids array<int>",
        CHUNK_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row of ``doc_id`` and ``ids`` to ``doc_id`` and ``text``. Null ``ids`` decode to an empty string."""
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(batches):
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_DECODE_BATCH_SIZE):
                yield [chunk["doc_id"], tokenizer_bc.value.decode(chunk["ids"])]

    typed_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<bigint>")
    )
    return map_batches(typed_df, decode_batches, "doc_id bigint, text string")


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Like ``encode``, but also add the ``decoded`` text in the same pass, to show where tokenization is lossy."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts):
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)]

    return map_texts(
        docs, encode_and_decode, "ids array<int>, decoded string", CHUNK_BYTES
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        token["normalized"] and config["normalizer"] for token in config["added_tokens"]
    ]
    is_supported_pipeline = (config["normalizer"], config["pre_tokenizer"]) in (
        (None, _BYTE_LEVEL_PRETOKENIZER),
        (_LOWERCASE_NORMALIZER, _WORD_LEVEL_PRETOKENIZER),
    )
    if model["type"] != "BPE" or any(unsupported_options) or not is_supported_pipeline:
        raise ValueError(
            "only plain byte-level and lower-cased word-level BPE tokenizers are supported"
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 bytes map to themselves, the rest to U+0100 and up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _normalize_lowercase(text: str) -> str:
    if text.isascii() or not _NON_LATIN_PATTERN.search(text):
        return text.lower()
    return normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str(text)
