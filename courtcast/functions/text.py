"""Text clean-up of HTML fragments as native column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "
UNICODE_MINUS = "−"

# All named character references. Looking one up walks along them, so the usual ones come first.
_USUAL = ("amp", "nbsp", "quot", "apos", "lt", "gt")
NAMED = {name: html5[f"{name};"] for name in (*_USUAL, *(n[:-1] for n in html5 if n.endswith(";") and n[:-1] not in _USUAL))}


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, r"<[^>]*>", "")


def decode_entities(c: Column) -> Column:
    """Named, decimal and hexadecimal character references as characters; unknown ones stay.

    "&amp;" is decoded last, so that "&amp;lt;" becomes "&lt;" and not "<".
    """
    named = F.from_json(F.lit(json.dumps(NAMED)), "map<string,string>")

    def character(ref: Column) -> Column:
        number = F.when(ref.rlike("^#[xX]"), F.conv(F.substring(ref, 3, 8), 16, 10)).otherwise(F.substring(ref, 2, 9))
        code = F.lpad(F.hex(number.try_cast("bigint")), 8, "0")
        return F.when(ref.startswith("#"), F.decode(F.unhex(code), "UTF-32")).otherwise(named[ref])

    def decoded(text: Column, found: Column) -> Column:
        ordered = F.concat(F.array_remove(found, "amp"), F.filter(found, lambda r: r == "amp"))
        return F.aggregate(ordered, text, lambda done, ref: F.replace(
            done, F.concat(F.lit("&"), ref, F.lit(";")), F.coalesce(character(ref), F.concat(F.lit("&"), ref, F.lit(";")))))

    references = F.lit(r"&(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);")
    return with_value(c, lambda text: F.when(F.contains(text, F.lit("&")), with_value(
        F.array_distinct(F.regexp_extract_all(text, references, F.lit(1))), lambda found: decoded(text, found))).otherwise(text))


def squash_spaces(c: Column) -> Column:
    """No-break spaces become spaces, ends are trimmed and inner runs collapse."""
    c = F.translate(c, NBSP, " ")
    return F.regexp_replace(F.trim(F.regexp_replace(c, r"\s+", " ")), r"^ +| +$", "")


def cell_text(c: Column) -> Column:
    """Visible text of an HTML cell: tags removed, entities decoded, spaces squashed."""
    return squash_spaces(decode_entities(strip_tags(c)))


def url_param(url: Column, name: str) -> Column:
    """A query-string value of ``url``, still percent-encoded; null if absent."""
    pattern = r"[?&]" + name + r"=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))
