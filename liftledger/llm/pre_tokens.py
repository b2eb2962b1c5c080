"""Text normalization and pre-tokenization, configured from a tokenizer file."""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Unicode whitespace. No pre-token spans a non-whitespace to whitespace boundary, so text can be split there safely.
WHITESPACE_CHARS = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The built-in split pattern of the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Cyrillic, punctuation, kana, common ideographs and Hangul: stable across all current Unicode versions.
STABLE_UNICODE_RANGES = r"\x00-\u02af\u0400-\u047f\u2000-\u205f\u3000-\u301f\u3041-\u3096\u30a1-\u30ff\u4e00-\u9fa5\uac00-\ud7a3"

_UNSTABLE_CHAR_PATTERN = re.compile(f"[^{STABLE_UNICODE_RANGES}]")
_IRREGULAR_SPACE = re.compile(f"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))")
_COLLAPSE_WHITESPACE_SPEC = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_PROBE_TEXT = "It's 12345 É.\n\n  (a)\t'll  \r\nb "


def _build_normalizer_step(spec: dict) -> Callable[[str], str]:
    if spec["type"] == "NFC":
        return partial(unicodedata.normalize, "NFC")
    if spec["type"] == "Lowercase":
        return str.lower
    if spec == _COLLAPSE_WHITESPACE_SPEC:
        return partial(_IRREGULAR_SPACE.sub, " ")
    raise ValueError(f"unsupported normalizer: {spec}")


def _get_split_pattern(spec: dict) -> str:
    match spec.get("pretokenizers", [spec]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {spec}")


class PreTokenizer:
    """Pre-tokenizer that uses Python's Unicode tables where they are guaranteed to match those of ``tokenizers``.

    Other text falls back to that library's reference normalizer and pre-tokenizer, which are ten times slower.
    """

    def __init__(self, spec: dict):
        added_tokens = spec["added_tokens"]
        normalizer = spec.get("normalizer") or {"normalizers": []}
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                "only added tokens that are matched as they are written are supported"
            )
        self.special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._steps = list(
            map(_build_normalizer_step, normalizer.get("normalizers", [normalizer]))
        )
        self._pattern = regex.compile(_get_split_pattern(spec["pre_tokenizer"]))
        empty_model_spec = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(spec | empty_model_spec))
        if self.split(_PROBE_TEXT) != [
            token
            for chunk in re.findall(r"\s*\S*", _PROBE_TEXT)
            for token in self.split(chunk)
        ]:
            raise ValueError(
                "only tokenizers whose words end before white space are supported"
            )

    def _words(self, text: str) -> list[str]:
        if _UNSTABLE_CHAR_PATTERN.search(text):
            text = self._library.normalizer.normalize_str(text) if self._steps else text
            return [
                text[start:end]
                for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                    text
                )
            ]
        for step in self._steps:
            text = step(text)
        return self._pattern.findall(text)

    def split(self, text: str) -> list[str | int]:
        """Split text into pre-tokens, replacing special tokens with their ids."""
        pre_tokens = []
        for index, segment in enumerate(self._special.split(text)):
            pre_tokens += [self.special[segment]] if index % 2 else self._words(segment)
        return pre_tokens
