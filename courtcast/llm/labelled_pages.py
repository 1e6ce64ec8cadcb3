"""Small web pages with labelled regions, from which the page model is trained.

``data-main`` marks a region of main text and ``data-other`` one of anything else. The
pages are made by combining each way to hold an article with each kind of region around
and inside it; their words are fillers, because the model looks at structure only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

LINE = "Some words of a line that say little here. "
TEXT = LINE * 6

ARTICLES = [
    '<article data-main>{}</article>',
    '<main data-main><article>{}</article></main>',
    '<main data-main>{}</main>',
    '<div class="content" data-main>{}</div>',
    '<div id="content"><div class="post-body" data-main>{}</div></div>',
    '<div class="entry-content" data-main>{}</div>',
    '<div class="wrapper"><section class="article-body" data-main>{}</section></div>',
    '<div class="story text" data-main>{}</div>',
    '<table><tr><td class="main article" data-main>{}</td></tr></table>',
    '<div data-main>{}</div>',
]

BODIES = [
    f'<h1>{LINE}</h1><p>{TEXT}</p><p>{TEXT}</p><p>Short.</p>',
    f'<h1>{LINE}</h1><p><b>{TEXT}<br><p>{TEXT}</p><p>{LINE}</p>',
    f'<header><h1>{LINE}</h1></header><p>{TEXT}<a href="/x">a link</a> {LINE}</p><h2>Part</h2><p>{TEXT}</p>',
    f'<p>{TEXT}</p><ul><li>{LINE}</li><li>{LINE}</li></ul><blockquote><p>{LINE}</p></blockquote>',
    f'<h2>Part</h2><p>{TEXT}<i>word</i> <em>word</em> <strong>word</strong> <span>word</span></p><pre>{LINE}</pre>',
    f'<p>{TEXT}</p><table><tr><th>Name</th><td>12</td></tr></table><ol><li>{LINE}</li></ol>',
    f'<h1>{LINE}</h1><div><p>{TEXT}</p></div><figure><figcaption>{LINE}</figcaption></figure><h3>Part</h3><p>{LINE}</p>',
    f'<p>{LINE}</p>',
]

LINKS = ''.join(f'<li><a href="/{k}">Item</a></li>' for k in range(5))
AROUND = [
    f'<nav data-other><ul>{LINKS}</ul></nav>',
    f'<ul class="menu" data-other>{LINKS}</ul>',
    f'<header class="site-header" data-other><h1>Site</h1><p>{LINE}</p></header>',
    f'<div id="header" data-other><a href="/">Home</a></div>',
    f'<footer data-other>&copy; Site &middot; {LINE}</footer>',
    f'<div class="footer" data-other><p>{LINE}</p></div>',
    f'<aside data-other><h3>More</h3><p>{TEXT}</p></aside>',
    f'<div class="sidebar widget" data-other><p>{TEXT}</p><ul>{LINKS}</ul></div>',
    f'<div class="cookie notice banner" data-other><p>{TEXT}</p><button>Accept</button></div>',
    f'<div class="breadcrumb nav" data-other><a href="/">Home</a> <a href="/a">Part</a></div>',
]
WITHIN = [
    f'<div class="ad" data-other>{LINE}</div>',
    f'<div class="advert sponsored" data-other><p>{TEXT}</p></div>',
    f'<div class="advertisement promo ads" data-other><p>{LINE}</p></div>',
    f'<form data-other><label>Name</label><input><p>{LINE}</p><button>Send</button></form>',
    f'<div class="newsletter subscribe signup" data-other><p>{LINE}</p></div>',
    f'<div class="share social" data-other><a href="/s">Share</a></div>',
    f'<div class="related" data-other><h3>Related</h3><ul>{LINKS}</ul></div>',
    f'<div class="comments" id="comments" data-other><h2>Comments</h2><div class="comment"><p>{TEXT}</p></div>'
    f'<div class="comment reply"><p>{LINE}</p></div></div>',
    f'<section id="comments" data-other><ol><li class="comment"><b>Reader</b><p>{TEXT}</p></li></ol></section>',
    f'<aside data-other><p>{TEXT}</p></aside>',
    f'<div class="notice popup modal alert" data-other>{LINE}</div>',
]


SHORT = "".join(f"<p>{text}</p>" for text in ("Yes.", "Two words.", LINE, TEXT, "So it went on.", LINE, "The end."))


def labelled_pages() -> Iterator[str]:
    around = cycle(AROUND)
    for article in ARTICLES:
        for body in BODIES:
            for within in WITHIN:
                before, after = [next(around) for _ in range(3)], next(around)
                page = article.format(body + SHORT + within + SHORT) + within
                yield f'<html><body>{"".join(before)}{page}{after}</body></html>'
                plain = f'{after}{within}{article.format(body + SHORT)}{before[0]}'
                yield f'<html><body><div class="page">{plain}</div></body></html>'
