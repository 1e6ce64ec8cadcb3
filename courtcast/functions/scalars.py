"""Scalar column functions of the forecasting jobs.

Each is a native expression so it stays inside whole-stage code generation and
never crosses into Python. ANSI mode is assumed: divisions, casts and indexing
use their ``try_`` or null-returning forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.text import NBSP, UNICODE_MINUS

# Separators between team and opponent in a matchup: " vs. " at home, " @ " away.
MATCHUP_SEPARATORS = (" vs. ", " @ ")

# An odds cell: side letter, line, signed American price, e.g. "O 24.5 -115".
ODDS_CELL = r"^([OU])\s*(\d+(?:\.\d+)?)\s*([+-]\d+)$"


def opponent_from_matchup(matchup: Column) -> Column:
    """Text after the first " vs. " or " @ "; null when neither occurs."""
    home, away = (F.instr(matchup, separator) for separator in MATCHUP_SEPARATORS)
    after = lambda at, separator: F.substr(matchup, at + len(separator))
    return F.when((home > 0) & ((away == 0) | (home < away)), after(home, MATCHUP_SEPARATORS[0])).when(
        away > 0, after(away, MATCHUP_SEPARATORS[1]))


def normalise_odds_text(c: Column) -> Column:
    """Unicode minus becomes '-', no-break spaces become spaces, ends trimmed."""
    return F.trim(F.translate(c, UNICODE_MINUS + NBSP, "- "))


def odds_parts(cell: Column, side: str) -> tuple[Column, Column]:
    """(line, price) of an odds cell for side 'O' or 'U'; both null if it does not read."""
    t = normalise_odds_text(cell)
    ok = t.rlike(ODDS_CELL) & (F.regexp_extract(t, ODDS_CELL, 1) == F.lit(side))
    line = F.when(ok, F.regexp_extract(t, ODDS_CELL, 2).try_cast("double"))
    price = F.when(ok, F.regexp_extract(t, ODDS_CELL, 3).try_cast("int"))
    return line, price


def odds_cell_readable(cell: Column, side: str) -> Column:
    t = normalise_odds_text(cell)
    return F.coalesce(t.rlike(ODDS_CELL) & (F.regexp_extract(t, ODDS_CELL, 1) == F.lit(side)),
                      F.lit(False))


def team_from_logo(src: Column) -> Column:
    """Last path segment of a logo URL, cut before '.png'."""
    last = F.substring_index(F.substring_index(src, "/", -1), "?", 1)
    return F.when(src.isNotNull(), F.substring_index(last, ".png", 1))


# A month name followed by a day number, e.g. "SUN MAR 2nd 7:00PM" -> ("MAR", "2").
_MONTH_DAY = r"\b(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[A-Z]*\.?\s+(\d{1,2})(?:ST|ND|RD|TH)?\b"


# Month abbreviations and their numbers.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _month_number(mon: Column) -> Column:
    return F.element_at(F.create_map(*[x for i, m in enumerate(MONTHS, start=1)
                                       for x in (F.lit(m), F.lit(i))]), mon)


def resolve_game_date(label: Column, as_of: Column) -> Column:
    """Date of a page's game label relative to ``as_of``.

    'Today' is as_of and 'Tomorrow' the day after; otherwise the month name and day
    number take as_of's year, plus one year when that lands over 180 days before
    as_of. An unreadable label gives null.
    """
    t = F.upper(F.trim(label))
    first = F.regexp_extract(t, r"^(\S+)", 1)
    mon = F.regexp_extract(t, _MONTH_DAY, 1)
    day = F.regexp_extract(t, _MONTH_DAY, 2)
    month = _month_number(mon)
    text = F.concat_ws("-", F.year(as_of).cast("string"),
                       F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    same_year = F.when(mon != "", F.try_to_date(text, "yyyy-MM-dd"))
    resolved = F.when(F.datediff(as_of, same_year) > 180,
                      F.add_months(same_year, 12)).otherwise(same_year)
    return (
        F.when(first == "TODAY", as_of)
        .when(first == "TOMORROW", F.date_add(as_of, 1))
        .otherwise(resolved)
    )


def format_game_date(d: Column) -> Column:
    """ISO text of a date, as the report files carry it."""
    return F.date_format(d, "yyyy-MM-dd")


def relative_edge(predict: Column, line: Column) -> Column:
    """(prediction - line) / line; null if either is null or the line is 0."""
    return F.when((line != 0) & predict.isNotNull(), (predict - line) / line)


def edge_side(dff: Column) -> Column:
    """'OVER' for a positive score, 'UNDER' otherwise; null stays null."""
    return F.when(dff > 0, F.lit("OVER")).when(dff <= 0, F.lit("UNDER"))


def implied_probability(odds: Column) -> Column:
    """Probability implied by an American price; null for null or -99..99."""
    o = odds.cast("double")
    return (
        F.when(odds >= 100, F.lit(100.0) / (o + 100.0))
        .when(odds <= -100, -o / (F.lit(100.0) - o))
    )


def utc_date(ts: Column, session_tz: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    if session_tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return F.to_date(ts)
    return F.to_date(F.to_utc_timestamp(ts, session_tz))
