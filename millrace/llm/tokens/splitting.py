"""The pre-tokenization pattern that splits text into words before byte-level BPE merges are applied."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex
from tokenizers import Regex, normalizers

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ALPHANUMERIC = r"[\p{L}\p{N}]+"


@cache
def portable_split_pattern() -> str:
    """Adapt ``SPLIT_PATTERN`` so the ``regex`` package splits text exactly as the tokenizer libraries do.

    ``regex`` uses a newer Unicode version. The tokenizer libraries treat its new letters and digits as
    unassigned code points, which end a word like punctuation, so they are excluded from both classes.
    """
    excluded = _regex_only_alphanumerics()
    if not excluded:
        return SPLIT_PATTERN
    letters = rf"[a-zA-Z[\p{{L}}--[{excluded}]]]"
    digits = rf"[0-9[\p{{N}}--[{excluded}]]]"
    return "(?V1)" + SPLIT_PATTERN.replace(r"\p{L}", letters).replace(r"\p{N}", digits)


def _regex_only_alphanumerics() -> str:
    """Return the letters and digits recognized only by ``regex``, as character class ranges without brackets."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    regex_chars = "".join(regex.findall(_ALPHANUMERIC, all_chars))
    regex_only_chars = normalizers.Replace(Regex(_ALPHANUMERIC), "").normalize_str(
        regex_chars
    )
    code_points = np.frombuffer(regex_only_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))
