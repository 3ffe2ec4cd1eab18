"""Model calls that a stopped run doesn't repeat, pacing, and the HTTP backend with a made-up endpoint."""

from __future__ import annotations

import io
import json
import os
import tempfile
import urllib.error
from collections import Counter

import pytest

from pairforge.operators.inference import BackendError, CallPace, CallResult, ChatCompletionsBackend, RateLimited, call_with_retry
from pairforge.operators.ledger import AnswerLedger
from pairforge.sources.store import PairStore
from tests.teacher import Teacher


class CountingTeacher(Teacher):
    """Notes each call in a file, and breaks the whole run at a given question."""

    def __init__(self, log: str, breaks_at: str | None = None):
        super().__init__()
        self.log, self.breaks_at = log, breaks_at

    def generate(self, messages, max_tokens=512, temperature=1.0):
        question = messages[-1]["content"]
        if question == self.breaks_at:
            os._exit(1)
        with open(self.log, "a", encoding="utf-8") as fh:
            fh.write(question + "\n")
        return super().generate(messages, max_tokens, temperature)


def test_a_restart_asks_only_for_missing_answers(spark):
    log = f"{tempfile.mkdtemp(prefix='calls-')}/log"
    rows = [(i, 0, [("user", f"question {i}")]) for i in range(20)]
    requests = spark.createDataFrame(rows, "seed_line_id long, sample_idx int, messages array<struct<role:string,content:string>>")
    ledger = AnswerLedger(spark, f"{tempfile.mkdtemp(prefix='ledger-')}/answers")
    with pytest.raises(Exception):
        ledger.answer(requests, lambda: CountingTeacher(log, "question 13"), concurrent_calls=2, chunk=2)
    before = Counter(open(log, encoding="utf-8").read().split("\n")[:-1])
    answers = ledger.answer(requests, lambda: CountingTeacher(log), concurrent_calls=2, chunk=2)
    assert sorted(r["seed_line_id"] for r in answers.collect()) == list(range(20)) and {r["status"] for r in answers.collect()} == {"ok"}
    calls = Counter(open(log, encoding="utf-8").read().split("\n")[:-1])
    # Only the wave that broke is asked again: questions 12 to 15.
    assert {q for q, n in calls.items() if n > 1} <= {f"question {i}" for i in range(12, 16)} and len(before) >= 12
    again = ledger.answer(requests, lambda: CountingTeacher(log, "question 1"), concurrent_calls=2, chunk=2)
    assert again.count() == 20


def test_requests_of_one_wave_are_not_written_before_they_are_asked(spark):
    rows = [(i, 0, [("user", f"question {i}")]) for i in range(5)]
    requests = spark.createDataFrame(rows, "seed_line_id long, sample_idx int, messages array<struct<role:string,content:string>>")
    root = tempfile.mkdtemp(prefix="ledger-")
    ledger = AnswerLedger(spark, f"{root}/answers")
    assert ledger.answer(requests, Teacher, concurrent_calls=2, chunk=3).count() == 5
    assert os.listdir(root) == ["answers"] and len(os.listdir(f"{root}/answers")) == 1
    assert ledger.answer(requests, Teacher, concurrent_calls=2, chunk=3).count() == 5
    assert len(os.listdir(f"{root}/answers")) == 1


class DyingStore(PairStore):
    """Loses its process before or after a commit is written."""

    def __init__(self, spark, root, after):
        super().__init__(spark, root)
        self.after = after

    def append(self, *args, **kwargs):
        if self.after:
            super().append(*args, **kwargs)
        raise RuntimeError("process lost")


def test_chat_completions_backend():
    # The endpoint and its answers are made up for this test.
    sent = []

    def transport(request, timeout):
        sent.append((request.full_url, json.loads(request.data), timeout))
        if len(sent) == 1:
            raise urllib.error.HTTPError(request.full_url, 429, "slow down", None, None)
        if len(sent) == 2:
            raise urllib.error.URLError("no route")
        return io.BytesIO(json.dumps({"choices": [{"message": {"content": None if len(sent) == 3 else "héllo"}}]}).encode())

    backend = ChatCompletionsBackend("http://teacher.invalid/v1/", "m", timeout_s=5, extra={"top_p": 0.5}, transport=transport)
    question = [{"role": "user", "content": "hi"}]
    with pytest.raises(RateLimited):
        backend.generate(question)
    with pytest.raises(BackendError):
        backend.generate(question)
    assert backend.generate(question) == "" and backend.generate(question, 7, 0.1) == "héllo"
    assert sent[-1] == ("http://teacher.invalid/v1/chat/completions", {"model": "m", "messages": question, "temperature": 0.1, "max_tokens": 7, "top_p": 0.5}, 5)
    sent.clear()
    result = call_with_retry(lambda: backend.generate(question), sleep=lambda s: None)
    assert (result.status, result.attempts, result.waited_s, result.limited) == ("ok", 3, 2.0, True)


def test_pace_falls_on_rate_limits_and_recovers():
    pace = CallPace()
    for _ in range(3):
        pace.after(CallResult("", "rate_limited", 3, 7.0, True))
    assert pace.pause == 2.0
    for _ in range(20):
        pace.after(CallResult("x", "ok", 1))
    assert pace.pause == 0.0
