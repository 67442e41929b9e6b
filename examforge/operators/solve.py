"""Send questions to a hosted language model and log every attempt.

The model call is the one side effect in the pipeline. It runs in
``mapInPandas`` with one client per task (``make_client`` is called once per
partition). Every attempt becomes a row of the raw reply log, which callers
write once and parse from, so a retried task or a second action never calls
the model for the same purpose twice. Reply ids hash (run tag, question,
attempt): a task retried by Spark produces the same ids, and the log's
at-least-once copies collapse on them.

Pacing holds for all tasks together: one question per ``interval_s`` seconds.
The questions are dealt to ``workers`` tasks, which start one interval apart and
then pause for ``workers`` intervals after each question. More workers overlap
the model's response times; they never raise the rate.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from examforge.formats import DEFAULT_RETRY_POLICY, RetryPolicy
from examforge.functions.retry import wait_seconds

# A client takes the prompt and the figure bytes and returns the reply text;
# it raises on a failed call, with the service's error text as the message.
Client = Callable[[str, list], str]

ATTEMPT_SCHEMA = ("reply_id long, question_id long, model_id string, attempt int, requested_at timestamp, "
                  "received_at timestamp, reply string, error string, prompt string, waited_s double")
EMPTY_REPLY = "Empty reply from model"


@dataclass(frozen=True)
class SolverSettings:
    model_id: str
    run_tag: str = "run"             # distinguishes reply ids of separate runs
    policy: RetryPolicy = field(default=DEFAULT_RETRY_POLICY)
    interval_s: float = 10.0         # seconds for each question, over all tasks
    workers: int = 1                 # tasks that send questions


def reply_id(run_tag: str, question_id: int, attempt: int) -> int:
    digest = hashlib.blake2b(f"{run_tag}/{question_id}/{attempt}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") & 0x7FFF_FFFF_FFFF_FFFF


def _now(clock: Callable[[], float]) -> dt.datetime:
    return dt.datetime.fromtimestamp(clock(), tz=dt.timezone.utc)


def solve_one(client: Client, question_id: int, prompt: str, images: list, settings: SolverSettings,
              sleep: Callable[[float], None], clock: Callable[[], float]) -> list[dict]:
    """All attempts for one question: retryable errors wait and retry, others end at once."""
    rows = []
    for attempt in range(settings.policy.max_attempts):
        requested = _now(clock)
        reply, error = None, None
        try:
            reply = client(prompt, images)
            if not reply:
                reply, error = "", EMPTY_REPLY
        except Exception as exc:
            error = str(exc) or type(exc).__name__
        wait = wait_seconds(error, attempt, settings.policy) if error and error != EMPTY_REPLY else None
        last = attempt == settings.policy.max_attempts - 1
        rows.append({"reply_id": reply_id(settings.run_tag, question_id, attempt), "question_id": question_id,
                     "model_id": settings.model_id, "attempt": attempt, "requested_at": requested,
                     "received_at": _now(clock), "reply": reply, "error": error, "prompt": prompt,
                     "waited_s": 0.0 if wait is None or last else float(wait)})
        if wait is None or last:
            break
        sleep(wait)
    return rows


def solve_questions(work: DataFrame, make_client: Callable[[], Client], settings: SolverSettings,
                    sleep: Callable[[float], None] = time.sleep,
                    clock: Callable[[], float] = time.time) -> DataFrame:
    """One log row per attempt for each row of ``work`` (id, prompt, images)."""
    work = work.repartition(settings.workers, "id")
    pause = settings.interval_s * settings.workers

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for batch in batches:
            if client is None:
                client = make_client()
                if settings.interval_s:
                    sleep(settings.interval_s * TaskContext.get().partitionId())
            out = []
            for qid, prompt, images in zip(batch["id"], batch["prompt"], batch["images"]):
                blobs = [bytes(i["content"]) for i in images] if images is not None else []
                out.extend(solve_one(client, int(qid), prompt, blobs, settings, sleep, clock))
                if pause:
                    sleep(pause)
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in ATTEMPT_SCHEMA.split(", ")])
            yield frame

    return work.select("id", "prompt", "images").mapInPandas(run, ATTEMPT_SCHEMA)
