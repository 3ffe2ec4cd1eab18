"""A made-up teacher for tests: each answer is a pure function of the prompt."""

from __future__ import annotations

import zlib

from pairforge.operators.inference import RateLimited


class Teacher:
    """Answers with 30 to 160 words, at most ``max_tokens``; with ``refuse_first``
    every third prompt meets a rate limit once."""

    model = "test-teacher"

    def __init__(self, refuse_first: bool = False):
        self.refuse_first = refuse_first
        self.seen: set[int] = set()

    def generate(self, messages: list[dict], max_tokens: int = 512, temperature: float = 1.0) -> str:
        number = zlib.crc32(str(messages).encode())
        if self.refuse_first and number % 3 == 0 and number not in self.seen:
            self.seen.add(number)
            raise RateLimited("scripted rate limit")
        return " ".join(f"word{number >> i % 20 & 255}" for i in range(min(30 + number % 131, max_tokens)))
