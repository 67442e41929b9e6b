"""Retry rules for failed model calls: which errors are retried and how long to wait."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_RETRY_POLICY, RetryPolicy


def _contains_any(text: Column, markers: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for m in markers:
        cond = cond | text.contains(m)
    return cond


def is_retryable(error: Column, policy: RetryPolicy = DEFAULT_RETRY_POLICY) -> Column:
    """True for quota and overload errors (case-sensitive markers)."""
    return F.coalesce(_contains_any(error, policy.retryable_markers), F.lit(False))


def retry_wait(error: Column, attempt: Column, policy: RetryPolicy = DEFAULT_RETRY_POLICY) -> Column:
    """Seconds to wait before the next attempt; NULL when the error is fatal.

    A ``retry in <x>s`` hint wins (x plus a margin); an unavailable service waits
    ``unavailable_wait_s * (attempt + 1)``; any other retryable error waits the default.
    """
    hint = F.when(error.rlike(policy.hint_pattern),
                  F.regexp_extract(error, policy.hint_pattern, 1).try_cast("double") + policy.hint_margin_s)
    unavailable = F.when(_contains_any(error, policy.unavailable_markers),
                         F.lit(policy.unavailable_wait_s) * (attempt + 1).cast("double"))
    wait = F.coalesce(hint, unavailable, F.lit(policy.default_wait_s))
    return F.when(is_retryable(error, policy), wait)


def wait_seconds(error: str, attempt: int, policy: RetryPolicy = DEFAULT_RETRY_POLICY) -> float | None:
    """The same rule as ``retry_wait`` for one error inside a solver task."""
    if not any(m in error for m in policy.retryable_markers):
        return None
    hint = re.search(policy.hint_pattern, error)
    if hint:
        return float(hint.group(1)) + policy.hint_margin_s
    if any(m in error for m in policy.unavailable_markers):
        return policy.unavailable_wait_s * (attempt + 1)
    return policy.default_wait_s
