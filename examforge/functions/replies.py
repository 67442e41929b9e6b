"""Parse raw model replies into answer fields, repairing common JSON mistakes.

All steps are JVM expressions: a ``when`` chain locates the JSON candidate,
``from_json`` into a ``map<string,string>`` parses it strictly (one parse gives
both the values, as text, and which keys are present), and the repairs
(unescaped LaTeX backslashes, single quotes) are regular-expression rewrites
tried only when the previous parse failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_REPLY_FORMAT, ReplyFormat
from examforge.functions.text import strip

# Strict JSON: no single quotes. A failed parse, or JSON that is not an object, gives NULL.
PARSE_OPTIONS = {"allowSingleQuotes": "false"}
# The anchored rule applies as soon as the object start is seen, even without a closing brace.
ANCHOR_START = r"(?U)\{\s*[\"']correct_answer[\"']"


def locate_method(reply: Column, fmt: ReplyFormat = DEFAULT_REPLY_FORMAT) -> Column:
    """Which rule finds the JSON candidate: fence, anchored, braces or none."""
    return (F.when(reply.rlike(fmt.fence_pattern), F.lit("fence"))
            .when(reply.rlike(ANCHOR_START), F.lit("anchored"))
            .when(reply.rlike(fmt.braces_pattern), F.lit("braces"))
            .otherwise(F.lit("none")))


def locate_candidate(reply: Column, method: Column, fmt: ReplyFormat = DEFAULT_REPLY_FORMAT) -> Column:
    """The candidate text for ``method``; rules never fall back once one applies."""
    return (F.when(method == "fence", strip(F.regexp_extract(reply, fmt.fence_pattern, 1)))
            .when(method == "anchored", F.regexp_extract(reply, fmt.anchored_pattern, 1))
            .when(method == "braces", F.regexp_extract(reply, fmt.braces_pattern, 1)))


def repair_backslashes(text: Column, fmt: ReplyFormat = DEFAULT_REPLY_FORMAT) -> Column:
    """Double each backslash that does not start a JSON escape; escape pairs are kept whole."""
    return F.regexp_replace(text, fmt.backslash_pattern, r"\\$1$2")


def repair_quotes(text: Column, fmt: ReplyFormat = DEFAULT_REPLY_FORMAT) -> Column:
    """Rewrite 'key': to "key": and a one-line : 'value' to : "value"."""
    keys = F.regexp_replace(text, fmt.quoted_key_pattern, '"$1":')
    return F.regexp_replace(keys, fmt.quoted_value_pattern, ': "$1"')


def parse_object(text: Column) -> Column:
    """Strict parse of one JSON object into key -> value text (text after it is ignored)."""
    return F.from_json(text, "map<string,string>", PARSE_OPTIONS)


def last_value(parsed: Column, key: str) -> Column:
    """The value of a key in a parsed object; of a repeated key, the last one."""
    return F.try_element_at(F.filter(F.map_entries(parsed), lambda entry: entry["key"] == key), F.lit(-1))["value"]


def parsed_ok(parsed: Column) -> Column:
    return parsed.isNotNull()


def has_control_char(text: Column) -> Column:
    """Tab, backspace, form feed or carriage return: a LaTeX command read as a JSON escape."""
    return F.coalesce(text.rlike("[\t\b\f\r]"), F.lit(False))
