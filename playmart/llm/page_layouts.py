"""Labelled pages to fit the main-text model on, made up from common layouts.

They say where regions stand, what they are called and what they hold.  Half of
the articles stand in elements whose names tell nothing, as on many real pages.
"""

from __future__ import annotations

from itertools import cycle, islice

#: Opening tags of what holds an article.
CONTENT = (
    "<article>", "<main>", '<div class="content">', '<div id="main-content">', '<section class="post-body">',
    '<div class="entry-content">', '<div class="article-text story">', '<article class="post">', "<div>", '<td class="text">',
)
#: Elements around an article that don't tell what they hold, outermost first.
PLAIN = (
    ("<div>",), ('<div class="row">', '<div class="col-8">'), ("<section>",), ("<table>", "<tr>", "<td>"), ("<div>", "<div>"),
    ('<div class="container wrapper">', "<section>"), ('<div class="grid">', '<div class="column">'), (), ("<div>", "<section>", "<div>"),
)
#: Other regions by what they hold: links, short texts or whole sentences.
LINKS = (
    "<nav>", '<ul class="menu">', '<div class="navbar navigation">', '<div id="sidebar">', '<aside class="related links">',
    '<div class="breadcrumb">', '<ul class="tags">', '<div class="share social">', '<div class="pagination pager">',
    '<div class="widget recommended">', '<header class="site-header">', '<div class="topbar header">', '<div class="toc">',
)
SHORT = (
    "<footer>", '<div class="footer copyright">', "<header>", '<div class="ad">', '<div class="ads advert sponsored">',
    '<form class="search">', '<form id="login">', '<div class="banner promo">', '<div class="byline meta">', "<aside>",
)
SENTENCES = (
    '<section class="comments">', '<div id="comments">', '<div class="comment reply">', '<ol class="commentlist discussion">',
    '<div class="cookie consent notice">', '<div class="notice alert disclaimer">', '<form class="newsletter signup subscribe">',
    '<div class="sidebar">', '<div class="advertisement">', '<aside class="teaser">', "<footer>", '<div class="ad">', '<div class="privacy legal">',
    '<div class="popup modal overlay">',
)
WORDS = "the river rose over night and people of village carried what they could to higher ground while water kept coming".split()


def sentences(seed: int, words: int) -> str:
    """Prose of so many words, a full stop after every ninth."""
    found = list(islice(cycle(WORDS[seed % 7 :] + WORDS[: seed % 5]), words))
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(found)) + "."


def closing(tag: str) -> str:
    return f"</{tag[1:].split()[0].rstrip('>')}>"


def region(tag: str, inside: str, label: str) -> str:
    return f'{tag[:-1]} data-content="{label}">{inside}{closing(tag)}'


def around(tags: tuple[str, ...], inside: str, label: str) -> str:
    """``inside`` within all of ``tags``, or as loose labelled text where there are none."""
    for tag in reversed(tags or ('<span>',)):
        inside = region(tag, inside, label)
    return inside


def labelled_pages(count: int = 260) -> list[str]:
    """Pages that go through all regions above in turn."""
    pages = []
    for i in range(count):
        links = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in WORDS[i % 9 : i % 9 + 6])
        menu = region(LINKS[i % len(LINKS)], f"<ul>{links}</ul>", "no")
        if i % 5 == 0:  # a menu in elements without a name
            loose = " ".join(f'<a href="/{w}">{w.capitalize()}</a>' for w in WORDS[i % 9 : i % 9 + 2 + i % 4])
            menu = around(PLAIN[i // 5 % len(PLAIN)], loose, "no")
        name = WORDS[i % 11].capitalize()
        line = sentences(i, 1 + i % 9).rstrip("." * (i % 2))
        short = region(SHORT[i % len(SHORT)], (f"<h1>{name}</h1>{line}", f"<label>{name}</label>", line)[i % 3], "no")
        heading = ("", f"<h3>{name}</h3>", f"<h2>{name}</h2>", f"<label>{name}</label>", f"<h4>{line}</h4>")[i % 5]
        long = region(SENTENCES[i % len(SENTENCES)], heading + "".join(f"<p>{sentences(i + k, 8 + (i + k) % 30)}</p>" for k in range(1 + i % 3)), "no")
        lengths = [(1 + i % 4, 60, 8 + i % 30, 120, 8 + (i + k) % 30, 5 + i % 4)[(i + k) % 6] for k in range(1 + i % 9)]
        paragraphs = "".join(f"<p>{sentences(i + k, n).rstrip('.' * ((i + k) % 3 == 0))}</p>" for k, n in enumerate(lengths))
        more = ("", "<h2>Over night</h2><h3>Water</h3><h4>Higher ground</h4>", "<blockquote>Higher ground.</blockquote>", "<ul><li>Water</li><li>Ground</li></ul>", "<pre>to higher ground</pre>")[i % 5]
        inside = f"<h1>{sentences(i, 1 + i % 12).rstrip('.' * (i % 2))}</h1>{paragraphs}{more}"
        inside += long if i % 4 == 0 else ""
        text = region(CONTENT[i // 2 % len(CONTENT)], inside, "yes") if i % 2 else around(PLAIN[i // 2 % len(PLAIN)], inside, "yes")
        rest = "" if i % 4 == 0 else long
        foot = region("<footer>", f"&copy; {sentences(i, 4 + i % 12)}", "no")
        pages.append(f"<html><body>{menu}{short}{text}{rest}{foot}</body></html>")
    return pages
