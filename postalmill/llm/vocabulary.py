"""Load the pre-tokenizer, merge rules and vocabulary from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Printable bytes other than space map to themselves; the rest map, in order, to U+0100 onward.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    b: 256 + i for i, b in enumerate(_UNPRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_UNICODE.items()}

# A word is a string of symbols. The last symbol is offset so that no word is a prefix of another.
# An added token is encoded as a single-symbol word.
_LAST_SHIFT = 0x200
_FIRST_ADDED = 0x10000

# Characters below the combining marks normalize identically in every Unicode version.
_FIRST_NFC_UNSTABLE_CHAR = "\N{COMBINING GRAVE ACCENT}"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


@dataclass(frozen=True)
class Merges:
    """BPE merge rules. `ranks`, `rights` and `lengths` describe each token's merge, by token ID."""

    symbols: dict[str, int]
    results: dict[tuple[int, int], int]
    ranks: list[int]
    rights: list[int]
    lengths: list[int]


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into the words within which BPE merges apply.

    `word_pattern` is set for tokenizers that lowercase text and drop whitespace. Their input can be
    pre-split at any space, and Latin text only needs the pattern. All other text runs through the
    file's normalizer and pre-tokenizer `steps` using `tokenizers`, because the result depends on
    that library's Unicode tables.
    """

    added: dict[str, str]
    added_pattern: regex.Pattern
    word_pattern: regex.Pattern | None
    steps: dict

    def words(self, text: str) -> list[str]:
        """Split `text` into words, preserving their order."""
        if not self.added_pattern.search(text):
            return self._ordinary_words(text)
        words = []
        for i, part in enumerate(self.added_pattern.split(text)):
            words += [self.added[part]] if i % 2 else self._ordinary_words(part)
        return words

    def _ordinary_words(self, text: str) -> list[str]:
        if self.word_pattern and text.isascii() and text.isprintable():
            words = self.word_pattern.findall(text.lower())
        elif self.word_pattern and max(text) < _FIRST_NFC_UNSTABLE_CHAR:
            matches = self.word_pattern.findall(text.lower())
            words = [
                word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                for word in matches
            ]
        else:
            normalizer = self._library.normalizer
            normalized = (
                normalizer.normalize_str(text) if normalizer is not None else text
            )
            words = [
                word
                for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        return [word[:-1] + chr(ord(word[-1]) + _LAST_SHIFT) for word in words]

    @cached_property
    def _library(self) -> Tokenizer:
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        return Tokenizer.from_str(json.dumps(self.steps | empty_model))


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. Decoding joins token bytes (`spellings`) with `separator`."""

    splitter: PreTokenizer
    merges: Merges
    spellings: pa.BinaryArray
    separator: bytes


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a `tokenizer.json` file. Raise ValueError for unsupported features that affect IDs."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_supported(config)
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    added_words = {
        content: chr(_FIRST_ADDED + i) for i, content in enumerate(added_ids)
    }
    alternatives = (
        "|".join(map(regex.escape, sorted(added_ids, key=len, reverse=True))) or "(?!)"
    )
    pre_tokenizer = PreTokenizer(
        added_words,
        regex.compile(f"({alternatives})"),
        _word_pattern(config),
        {step: config[step] for step in ("normalizer", "pre_tokenizer")},
    )

    vocab = config["model"]["vocab"] | added_ids
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_byte_level = config["decoder"] and token not in added_ids
        token_bytes[token_id] = (
            token.translate(_UNICODE_TO_BYTE).encode("latin-1")
            if is_byte_level
            else token.encode()
        )
    added_symbols = {
        added_words[content]: token_id for content, token_id in added_ids.items()
    }
    merges = _read_merges(config["model"], added_symbols, len(token_bytes))
    return Vocabulary(
        pre_tokenizer, merges, pa.array(token_bytes), b"" if config["decoder"] else b" "
    )


def _read_merges(model: dict, added_symbols: dict[str, int], n_tokens: int) -> Merges:
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    merges = Merges(
        dict(added_symbols), {}, [-1] * n_tokens, [-1] * n_tokens, [1] * n_tokens
    )
    for codepoint in _BYTE_TO_UNICODE.values():
        merges.symbols[chr(codepoint)] = vocab[chr(codepoint)]
        merges.symbols[chr(codepoint + _LAST_SHIFT)] = vocab[chr(codepoint) + suffix]
    known_ids = set(merges.symbols.values())
    for rank, rule in enumerate(model["merges"]):
        parts = rule.split(" ") if isinstance(rule, str) else rule
        left = vocab[parts[0]]
        right = vocab[parts[1]]
        merged = vocab["".join(parts)]
        if merged in known_ids or left not in known_ids or right not in known_ids:
            raise ValueError(
                f"merge {rank} must make a new token out of two earlier ones"
            )
        known_ids.add(merged)
        merges.results[left, right] = merged
        merges.ranks[merged], merges.rights[merged] = rank, right
        merges.lengths[merged] = merges.lengths[left] + merges.lengths[right]
    return merges


def _get_pipeline_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _word_pattern(config: dict) -> regex.Pattern | None:
    match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": source},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            _get_pipeline_steps(config["normalizer"], "normalizers")
            == _LOWERCASE_NORMALIZERS
        ):
            pattern = regex.compile(source)
            if not pattern.groups and " " not in "".join(
                pattern.findall(" a a 1 1 . . ")
            ):
                return pattern
    return None


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    if model["type"] != "BPE" or [step["type"] for step in pre_tokenizers[-1:]] != [
        "ByteLevel"
    ]:
        raise ValueError("only byte-level BPE tokenizers are supported")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"decoder {config['decoder']['type']} is not supported")
    unsupported = ["dropout", "continuing_subword_prefix", "ignore_merges"]
    unsupported += ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    for option in unsupported:
        if any(section.get(option) for section in [model, *config["added_tokens"]]):
            raise ValueError(f"tokenizer option {option} is not supported")
