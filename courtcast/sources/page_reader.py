"""Reading of one archived page: its game blocks and its table rows, as plain texts.

These helpers see one page at a time. ``pages`` runs them in the tasks that read the pages.
"""

from __future__ import annotations

import re

from courtcast.functions.text import NAMED, NBSP

# Class names that mark a game block's title (two team logos) and its date label.
TITLE_CLASS = "sportsbook-event-accordion__title-wrapper"
DATE_CLASS = "sportsbook-event-accordion__date"

TAG_NAME = r"(?i)^<(/?[a-z][a-z0-9]*)"
OPEN_CLASS = r"(?i)^[a-z][^>]*\bclass\s*=\s*\"([^\"]*[^\"\w-])?$"
TABLE_SPLIT = r"(?i)<table\b"
TABLE_BODY = r"(?is)^(.*?)</table\s*>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>"
IMG_SRC = r"(?is)<img\b[^>]*\bsrc\s*=\s*\"([^\"]*)\""

_TAG_NAME, _OPEN_CLASS, _TABLE_SPLIT, _TABLE_BODY, _ROW, _CELL, _IMG_SRC = (
    re.compile(p, re.ASCII) for p in (TAG_NAME, OPEN_CLASS, TABLE_SPLIT, TABLE_BODY, ROW, CELL, IMG_SRC))
_NAME, _GOES_ON, _TAG, _SPACES = (re.compile(p, re.ASCII) for p in ("[A-Za-z0-9]*", r"[\w-]", "<[^>]*>", r"\s+"))
_REFERENCE = re.compile("&(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);")

Block = tuple[int, str | None, str | None, str]  # number, away and home code, date label


def _character(reference: str) -> str:
    """What a character reference stands for; unknown ones stay."""
    if not reference.startswith("#"):
        return NAMED.get(reference, f"&{reference};")
    code = int(reference[2:], 16) if reference[1] in "xX" else int(reference[1:])
    return chr(code) if code < 0xD800 or 0xDFFF < code < 0x110000 else f"&{reference};"


def plain_text(html: str) -> str:
    """The text without tags, character references decoded; "&amp;" last, so "&amp;lt;" becomes "&lt;"."""
    text = _TAG.sub("", html)
    if "&" in text:
        for reference in sorted(dict.fromkeys(_REFERENCE.findall(text)), key="amp".__eq__):
            text = text.replace(f"&{reference};", _character(reference))
    return text


def cells(row: str) -> list[str]:
    """The visible text of each cell, with single spaces."""
    return [_SPACES.sub(" ", plain_text(cell).replace(NBSP, " ")).strip(" ") for cell in _CELL.findall(row)]


def openings(html: str, cls: str) -> list[tuple[str, str]]:
    """For each tag that carries ``cls``: its name and what follows it up to the next such name."""
    pieces = html.split(cls)
    found = []
    for before, after in zip(pieces, pieces[1:]):
        tag = before[before.rfind("<") + 1:]
        if _OPEN_CLASS.search(tag) and not _GOES_ON.match(after):
            found.append((_NAME.match(tag)[0], after[after.find(">") + 1:]))
    return found


def _inner(tag: str, rest: str) -> str:
    """``rest`` up to the closing tag of the element ``tag`` that it stands in."""
    short = rest.split(f"</{tag}>", 1)[0]
    if f"<{tag}" not in short and short != rest:
        return short
    depth, kept = 1, []  # another element of that name opens first: count them
    for part in re.split("(?=<)", rest):
        name = _TAG_NAME.match(part)
        name = name[1].lower() if name else ""
        depth += (name == tag.lower()) - (name == f"/{tag.lower()}")
        if not depth:
            break
        kept.append(part)
    return "".join(kept)


def _team(logos: list[str], i: int) -> str | None:
    """The last part of a logo's address, cut before ".png"."""
    return logos[i].rsplit("/", 1)[-1].split("?", 1)[0].split(".png", 1)[0] if i < len(logos) else None


def game_blocks(html: str) -> list[Block]:
    """The n-th title paired with the n-th date label, as far as both go."""
    blocks = []
    for i, (title, date) in enumerate(zip(openings(html, TITLE_CLASS), openings(html, DATE_CLASS)), 1):
        logos = _IMG_SRC.findall(_inner(*title))
        blocks.append((i, _team(logos, 0), _team(logos, 1), plain_text(_inner(*date)).replace(NBSP, " ").strip(" ")))
    return blocks


def table_rows(html: str, names: tuple[str, ...]) -> list[tuple]:
    """Table, row and block number, the block's texts, and the cells under the headers ``names``.

    A table belongs to the last block whose title stands before it. Its first row is the header.
    """
    first, *pieces = _TABLE_SPLIT.split(html)
    blocks, titles, found = game_blocks(html) if pieces else [], len(openings(first, TITLE_CLASS)), []
    for table, piece in enumerate(pieces, 1):
        body = _TABLE_BODY.match(piece)
        header, *rows = (_ROW.findall(body[1]) if body else []) or [""]
        header = cells(header)
        at = [header.index(name) if name in header else None for name in names]
        block = blocks[titles - 1][1:] if 0 < titles <= len(blocks) else (None, None, None)
        for number, row in enumerate(rows, 1):
            texts = cells(row)
            found.append((table, number, titles or None, *block, *[None if i is None or i >= len(texts) else texts[i] for i in at]))
        titles += len(openings(piece, TITLE_CLASS))
    return found
