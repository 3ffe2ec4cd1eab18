"""Vectorised word and shingle hashes of a text."""

from __future__ import annotations

import re

import numpy as np

#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese.
SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_LETTER = re.compile(f"[{SPACELESS}]")

_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a xor-shift-multiply finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        factors = np.full(max(n, 1 << 17), base)
        factors[0] = 1
        _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers[name][:n]


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each white-space separated word, lower-cased, in order.

    In scripts without spaces between words every letter counts as a word.
    A running polynomial sum over the text's bytes gives every word's hash as
    a difference, whatever its place.
    """
    text = text or ""
    if not text.isascii() and _LETTER.search(text):
        text = _LETTER.sub(r" \g<0> ", text)
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = raw > 32
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power("up", _STEP, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(raw))[starts])


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of each run of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _STEP + words[k : k + n]
    return mix(total)


def occurrences(values: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if new.all():
        return np.zeros(len(values), np.uint64)
    at = np.arange(len(values))
    first = np.maximum.accumulate(np.where(new, at, 0))
    out = np.empty(len(values), np.uint64)
    out[order] = at - first
    return out
