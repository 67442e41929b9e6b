"""JSON text columns of the bank: options (label -> text) and figure names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: single quotes are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false"}


def _whole(text: Column, kind: str) -> Column:
    """Parse JSON text that must end with its value: as a field of an object, text behind it spoils the next field."""
    wrapped = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), f"value {kind}, end int", STRICT_JSON)
    return F.when(wrapped["end"] == 1, wrapped["value"])


def parse_options(options: Column) -> Column:
    """``options`` JSON text as map<string,string>; NULL when NULL or not an object."""
    return _whole(options, "map<string,string>")


def parse_names(image_urls: Column) -> Column:
    """``image_urls`` JSON text as array<string>; NULL when NULL or not an array."""
    return _whole(image_urls, "array<string>")


def options_to_json(options: Column) -> Column:
    """map<string,string> to JSON text, NULL when NULL or empty (non-ASCII kept)."""
    return F.when(F.size(options) > 0, F.to_json(options))


def names_to_json(names: Column) -> Column:
    """array<string> to JSON text, NULL when NULL or empty."""
    return F.when(F.size(names) > 0, F.to_json(names))
