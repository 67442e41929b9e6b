"""Single-machine reply parsing and routing rules, used as test oracles."""

from __future__ import annotations

import json
import re

FIELDS = ("correct_answer", "answer_explanation", "difficulty_level", "category")
ALGEBRA, GEOMETRY = "Đại số", "Hình học"


def locate(reply: str):
    """The first fenced part, else from an object that opens with the answer, else from any brace, to the last brace."""
    parts = reply.split("```", 2)
    if len(parts) == 3:
        return "fence", parts[1].removeprefix("json").strip()
    last = reply.rfind("}") + 1
    opening = [i for i, c in enumerate(reply) if c == "{"]
    for at in opening:
        inside = reply[at + 1:].lstrip()
        if inside[:1] in ("'", '"') and inside[1:15] == "correct_answer" and inside[15:16] in ("'", '"'):
            return "anchored", reply[at:last]
    if opening and opening[0] < last:
        return "braces", reply[opening[0]:last]
    return "none", None


def _load(text):
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except (json.JSONDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def repair_backslashes(text: str) -> str:
    return re.sub(r'\\([\\"/bfnrtu])|(\\)', lambda m: "\\" + (m.group(1) or "") + (m.group(2) or ""), text)


def repair_quotes(text: str) -> str:
    """Walk over the text twice: give keys double quotes, then values that end on their line."""
    def spaces(at: int) -> int:
        while text[at:at + 1].isspace():
            at += 1
        return at

    for rewrite_keys in (True, False):
        done, at = [], 0
        while at < len(text):
            start = at if rewrite_keys else spaces(at + 1)
            end = text.find("'", start + 1) if text[start:start + 1] == "'" and (rewrite_keys or text[at] == ":") else -1
            word, colon = text[start + 1:end], spaces(end + 1)
            if end > 0 and rewrite_keys and word and word.replace("_", "a").isalnum() and text[colon:colon + 1] == ":":
                done.append(f'"{word}":')
                at = colon + 1
            elif end > 0 and not rewrite_keys and "\n" not in word:
                done.append(f': "{word}"')
                at = end + 1
            else:
                done.append(text[at])
                at += 1
        text = "".join(done)
    return text


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse(reply: str):
    """(outcome, fields dict, has_category, has_error_key, flagged)."""
    method, cand = locate(reply)
    if cand is None:
        return "error", dict.fromkeys(FIELDS), False, False, False
    for outcome, text in (("strict", cand), ("backslashes", repair_backslashes(cand)),
                          ("quotes", repair_quotes(repair_backslashes(cand)))):
        obj = _load(text)
        if obj is not None:
            fields = {f: as_text(obj.get(f)) for f in FIELDS}
            flagged = any(v is not None and re.search("[\t\b\f\r]", v) for v in fields.values())
            return outcome, fields, "category" in obj, "error" in obj, bool(flagged)
    return "error", dict.fromkeys(FIELDS), False, False, False


def usable(reply: str | None) -> tuple[bool, dict, str | None]:
    """Whether a reply may be applied, its fields and the stored category spelling."""
    if reply is None:
        return False, {}, None
    outcome, fields, has_cat, has_err, _ = parse(reply)
    if outcome == "error" or has_err:
        return False, fields, None
    cat = fields["category"] if has_cat else ALGEBRA
    stored = {ALGEBRA.lower(): ALGEBRA, GEOMETRY.lower(): GEOMETRY}.get(cat.lower()) if cat is not None else None
    ok = ((fields["correct_answer"] is None or len(fields["correct_answer"]) <= 1)
          and (fields["difficulty_level"] is None or len(fields["difficulty_level"]) <= 50)
          and (fields["answer_explanation"] is None or len(fields["answer_explanation"].encode()) <= 65535)
          and stored is not None)
    return ok, fields, stored
