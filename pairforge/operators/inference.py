"""Teacher model calls as a partition-parallel Spark job.

Requests are repartitioned to set concurrency, then ``mapInPandas`` opens
one backend per task (a factory is shipped, not a client), sends rows in
fixed-size batches, falls back to one call per row when a backend cannot
batch, and closes the backend in ``finally``.  Every row leaves with
``output``, ``status`` (ok, rate_limited, error) and ``attempts``; failures
become empty outputs so the job goes on.  Model calls are not repeatable,
so callers write the raw responses once before filtering or counting.

The retry policy waits 1, 2 and 4 seconds after rate limits and gives up
with an empty output; other errors wait 1 second between attempts.  A rate limit
also slows down the task's later calls, until they succeed for a while.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RATE_LIMIT_WAITS = (1.0, 2.0, 4.0)
ERROR_WAIT = 1.0
MAX_ATTEMPTS = 3


class RateLimited(Exception):
    """The endpoint asked us to slow down."""


class BackendError(Exception):
    """Any other failed call."""


@dataclass
class CallResult:
    output: str
    status: str
    attempts: int
    waited_s: float = 0.0
    #: Whether any attempt met a rate limit.
    limited: bool = False


def call_with_retry(
    call: Callable[[], str | None],
    sleep: Callable[[float], None] = time.sleep,
    attempts: int = MAX_ATTEMPTS,
    rate_limit_waits: Sequence[float] = RATE_LIMIT_WAITS,
    error_wait: float = ERROR_WAIT,
) -> CallResult:
    """Run ``call`` with the retry policy; never raises."""
    waited = 0.0
    status = "error"
    limited = False
    for attempt in range(1, attempts + 1):
        try:
            text = call()
            return CallResult("" if text is None else str(text), "ok", attempt, waited, limited)
        except RateLimited:
            status = "rate_limited"
            limited = True
            wait = rate_limit_waits[min(attempt - 1, len(rate_limit_waits) - 1)]
        except Exception:
            status = "error"
            wait = error_wait if attempt < attempts else 0.0
        if wait:
            sleep(wait)
            waited += wait
    return CallResult("", status, attempts, waited, limited)


@dataclass
class CallPace:
    """The pause before each call of a task: doubled by a rate limit, shortened by every answer."""

    first: float = 0.5
    longest: float = 30.0
    recovery: float = 0.8
    pause: float = 0.0

    def after(self, result: CallResult) -> None:
        if result.limited:
            self.pause = min(self.longest, max(self.first, 2 * self.pause))
        elif result.status == "ok":
            self.pause = self.pause * self.recovery if self.pause > self.first / 10 else 0.0


# --- backends -------------------------------------------------------------------------


@dataclass
class ChatCompletionsBackend:
    """A chat-completions HTTP endpoint.  The caller names the environment
    variable that holds the key; nothing is looked up implicitly."""

    base_url: str
    model: str
    api_key_env: str | None = None
    timeout_s: float = 60.0
    extra: dict = field(default_factory=dict)
    #: Opens a request and returns the response, as ``urllib.request.urlopen`` does.
    transport: Callable = urllib.request.urlopen

    def generate(self, messages: list[dict], max_tokens: int = 512, temperature: float = 1.0) -> str:
        body = {"model": self.model, "messages": messages, "temperature": temperature, "max_tokens": max_tokens}
        body.update(self.extra)
        req = urllib.request.Request(
            self.base_url.rstrip("/") + "/chat/completions",
            data=json.dumps(body).encode("utf-8"),
            headers={"Content-Type": "application/json"},
        )
        if self.api_key_env:
            req.add_header("Authorization", "Bearer " + os.environ[self.api_key_env])
        try:
            with self.transport(req, timeout=self.timeout_s) as resp:
                payload = json.loads(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            if e.code == 429:
                raise RateLimited(str(e)) from e
            raise BackendError(str(e)) from e
        except (urllib.error.URLError, TimeoutError) as e:
            raise BackendError(str(e)) from e
        content = payload["choices"][0]["message"].get("content")
        return "" if content is None else content

    def close(self) -> None:
        pass


# --- the Spark job ---------------------------------------------------------------------

RESULT_FIELDS = [
    T.StructField("output", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("waited_s", T.DoubleType()),
    T.StructField("teacher_model", T.StringType()),
]


def _to_messages(value) -> list[dict]:
    return [{"role": m["role"], "content": m["content"]} for m in value]


def generate(
    requests: DataFrame,
    backend_factory: Callable[[], object],
    messages_col: str = "messages",
    batch_size: int = 8,
    concurrent_calls: int = 16,
    max_tokens: int = 512,
    temperature: float = 1.0,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Append one teacher response per request row, with status and attempts.

    The rows are dealt evenly to ``concurrent_calls`` tasks, one call at a time
    each.  Columns named max_tokens and temperature override the arguments for
    their row; a backend's batch holds rows of equal settings.  Each row is retried on its own
    (a failure does not blank its batch), and a short or failed batch call
    falls back to per-row calls.
    """
    out_schema = T.StructType(list(requests.schema.fields) + RESULT_FIELDS)
    requests = requests.repartition(concurrent_calls)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = backend_factory()
        model = getattr(backend, "model", None)
        pace = CallPace()
        try:
            for pdf in batches:
                msgs = [_to_messages(v) for v in pdf[messages_col]]
                results: list[CallResult | None] = [None] * len(msgs)
                tokens = pdf["max_tokens"].fillna(max_tokens) if "max_tokens" in pdf else [max_tokens] * len(msgs)
                heat = pdf["temperature"].fillna(temperature) if "temperature" in pdf else [temperature] * len(msgs)
                alike: dict[tuple[int, float], list[int]] = {}
                for i, (limit, t) in enumerate(zip(tokens, heat)):
                    alike.setdefault((int(limit), float(t)), []).append(i)
                chunks = [(s, at[i : i + batch_size]) for s, at in alike.items() for i in range(0, len(at), batch_size)]
                for (limit, t), at in chunks:
                    settings = {"max_tokens": limit, "temperature": t}
                    got = None
                    if getattr(backend, "batching", False) and hasattr(backend, "generate_batch"):
                        try:
                            got = backend.generate_batch([msgs[i] for i in at], **settings)
                        except Exception:
                            got = None
                    if got is not None and len(got) == len(at):
                        for i, text in zip(at, got):
                            results[i] = CallResult("" if text is None else str(text), "ok", 1)
                        continue
                    for i in at:
                        if pace.pause:
                            sleep(pace.pause)
                        results[i] = call_with_retry(lambda i=i: backend.generate(msgs[i], **settings), sleep=sleep)
                        pace.after(results[i])
                out = pdf.copy()
                out["output"] = [r.output for r in results]
                out["status"] = [r.status for r in results]
                out["attempts"] = [r.attempts for r in results]
                out["waited_s"] = [r.waited_s for r in results]
                out["teacher_model"] = model
                yield out
        finally:
            close = getattr(backend, "close", None)
            if close:
                close()

    return requests.mapInPandas(run, out_schema)
