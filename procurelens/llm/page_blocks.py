"""Text blocks of web pages, and labelled pages to learn from."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# A quote opens a value only straight after an equals sign; anywhere else it is an ordinary character.
_REST = r"""(?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/]){_REST}(?<=/)>"
    rf"|<(script|style|noscript|template|svg|textarea|select|title)(?=[\s/>]){_REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({_REST})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_MAYBE_HIDDEN = re.compile(r"hidden|display", re.I)
_LABEL = re.compile(r"\bdata-text\b")
_SPACE = re.compile(r"\s+")
_NEAREST = 100  # elements around a block that tell about it

# Elements that run inside a line of text; every other element starts a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that leave an open head open; scripts, styles and titles are skipped as a whole.
_IN_HEAD = frozenset("base link meta".split())
# A new paragraph or item ends an open one, which pages often don't close.
_CLOSED_BY_BLOCKS = frozenset(["p"])
_CLOSED_BY_OWN_KIND = frozenset("li dt dd tr td th option".split())


@dataclass
class Block:
    """A run of text between block elements, with the elements around it."""

    text: str
    tags: tuple[str, ...]
    names: tuple[str, ...]  # words of the class, id and role attributes around it
    linked: int  # characters inside links
    labelled: bool  # inside an element marked data-text


def _is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden``, ``aria-hidden=true`` or a style with ``display: none``."""
    if not _MAYBE_HIDDEN.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value).strip().lower())
    style = dict(re.findall(r"(?:^|;)\s*([a-z-]+)\s*:\s*([a-z-]+)", values.get("style", "")))
    return "hidden" in values or values.get("aria-hidden") == "true" or style.get("display") == "none"


def blocks(page: str | None) -> list[Block]:
    """Blocks of a page in order, with character references decoded and white space runs turned into one space.

    Comments, scripts, styles, the head and hidden elements have no text.
    Unclosed and stray tags are taken as browsers take them, roughly: a closing tag
    closes everything opened since its element, and text or a body element ends an open head.
    """
    page = page or ""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool, bool]] = []  # tag, names, hidden, labelled
    around: Counter = Counter()  # open elements by tag, and hidden and labelled ones
    pieces: list[tuple[str, bool]] = []

    def enter(tag: str, names: tuple[str, ...], hidden: bool, labelled: bool) -> None:
        stack.append((tag, names, hidden, labelled))
        around.update({tag: 1, "*hidden": hidden, "*labelled": labelled})

    def leave(tag: str) -> None:
        """Ends the innermost open ``tag`` and everything inside it."""
        while True:
            ended, _, hidden, labelled = stack.pop()
            around.subtract({ended: 1, "*hidden": hidden, "*labelled": labelled})
            if ended == tag:
                return

    def flush() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(p for p, _ in pieces))).strip()
        if text:
            linked, near = sum(len(p) for p, inside in pieces if inside), stack[-_NEAREST:]
            names = tuple(n for _, own, _, _ in near for n in own)
            found.append(Block(text, tuple(s[0] for s in near if s[0] not in INLINE), names, linked, around["*labelled"] > 0))
        pieces.clear()

    def end_head() -> None:
        if stack and stack[-1][0] == "head":
            leave("head")

    def write(text: str) -> None:
        if text.strip():
            end_head()
        if text and not around["*hidden"]:
            pieces.append((text, around["a"] > 0))

    last = 0
    for match in _TOKEN.finditer(page):
        write(page[last : match.start()])
        last = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        if match[2]:
            if around[tag] > 0:
                leave(tag)
            continue
        if tag not in _IN_HEAD:
            end_head()
        if tag == "br":
            write(" ")
        if tag in _EMPTY or match[4].endswith("/"):
            continue
        if tag not in INLINE:
            top = next((s[0] for s in reversed(stack) if s[0] not in INLINE), "")
            if top in _CLOSED_BY_BLOCKS or top == tag and tag in _CLOSED_BY_OWN_KIND:
                leave(top)
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(match[4]))
        words = tuple(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))
        enter(tag, words, tag == "head" or _is_hidden(match[4]), bool(_LABEL.search(match[4])))
    write(page[last:])
    flush()
    return found


_PROSE = (
    "The river rose overnight, and by noon the lower fields were under water.",
    "Engineers had warned for years that the old wall would not hold, and few listened.",
    "Nobody was hurt.",
    "A second survey, begun in March, covers the whole valley; its results are due next spring.",
    "She said the repairs would take two years. The town has already found half of the money.",
    "Why it failed is still unclear",
)
_HEADLINES = ("Flood breaks the old river wall", "What we know so far")
_LINKS = ("Home", "News", "Sport", "About us", "Contact", "Archive")
_NOTES = {
    "notice": ("We use cookies to improve this site.", "Accept all"),
    "ad": ("Save 40 percent on garden chairs, this week only.", "Shop now"),
    "comment": ("Great article, thanks for writing this!", "I was there and it was worse than this says.", "Reply"),
    "related": ("Five walks along the coast", "How bread is made"),
    "form": ("Sign up for our newsletter", "Your e-mail address"),
    "footer": ("Copyright 2024 The Valley Post. All rights reserved.", "Privacy", "Terms of use"),
}


def _menu(open_tag: str, close_tag: str) -> str:
    return open_tag + "<ul>" + "".join(f'<li><a href="/x">{x}</a></li>' for x in _LINKS) + "</ul>" + close_tag


def _note(kind: str, open_tag: str, close_tag: str, tag: str = "p") -> str:
    return open_tag + "".join(f"<{tag}>{x}</{tag}>" for x in _NOTES[kind]) + close_tag


def labelled_pages() -> list[str]:
    """Small invented pages in common layouts; the main text lies in elements marked ``data-text``."""
    prose = "".join(f"<p>{x}</p>" for x in _PROSE)
    head, second = _HEADLINES
    loose = "".join(f"<p><b>{x}<br>" for x in _PROSE)
    footer = _note("footer", "<footer>", "</footer>")
    plain_footer = _note("footer", '<div id="footer">', "</div>", "span")
    comments = _note("comment", '<div class="comments">', "</div>")
    menu, plain_menu = _menu("<nav>", "</nav>"), _menu('<div class="menu top-nav">', "</div>")
    return [
        f"<body>{menu}<div class=ad>{_NOTES['ad'][0]}</div><article data-text><h1>{head}</h1>{prose}</article>{footer}</body>",
        f"<body>{menu}<div class=ads>{_PROSE[0]}</div><article data-text><h1>{head}</h1>{loose}</article><footer>{_PROSE[3]}</footer></body>",
        f"<body><header><h1>The Valley Post</h1></header>{menu}<main><article data-text><h1>{head}</h1>{prose}<h2>{second}</h2>{prose}"
        f"<ul><li>{_PROSE[0]}</li><li>{_PROSE[2]}</li></ul></article><section id=comments>{_note('comment', '', '')}</section></main>"
        f"{_note('related', '<aside>', '</aside>')}{footer}</body>",
        f"<body>{plain_menu}{_note('notice', '<div class=cookie-notice>', '</div>')}<div class=content><div data-text><h1>{head}</h1>{prose}"
        f"<blockquote>{_PROSE[4]}</blockquote></div>{_note('ad', '<div class=advert>', '</div>')}<div data-text>{prose}<div>{_PROSE[3]}</div></div></div>{comments}{plain_footer}</body>",
        f"<body>{plain_menu}<div class=content data-text><h1>{head}</h1>{prose}<div>{_PROSE[1]}</div></div>{comments}</body>",
        f"<body>{plain_menu}<table><tr><td class=sidebar>{_note('related', '', '')}</td><td data-text><h2>{head}</h2>{prose}</td></tr></table>{plain_footer}</body>",
        f"<body>{menu}<main data-text><h1>{head}</h1><p>{_PROSE[2]}</p></main>{_note('form', '<form>', '</form>', 'label')}{footer}</body>",
        f"<body>{_note('notice', '<div id=consent role=dialog>', '</div>')}<article><header data-text><h1>{head}</h1></header><div data-text>{prose}</div>"
        f"{_note('form', '<form class=newsletter>', '</form>')}{_note('related', '<div class=related-posts>', '</div>')}<footer>{_NOTES['footer'][1]}</footer></article>{comments}</body>",
        f"<body><div class=banner>{_NOTES['ad'][0]}</div><div class=post-body data-text>{prose}<pre>a = b</pre></div>{_note('comment', '<ol class=commentlist>', '</ol>', 'li')}</body>",
        f"<body data-text><h1>{head}</h1>{prose}</body>",
        f"<body>{menu}{footer}</body>",
        f"<body><main data-text><h1>{head}</h1>{prose}</main><aside><p>{_PROSE[1]}</p></aside></body>",
        f"<body><div class=story data-text>{prose}</div><div class=sidebar><p>{_PROSE[4]}</p></div></body>",
        f"<body>{_menu('<header>', '</header>')}<section data-text><h1>{head}</h1>{loose}</section>{_note('related', '<section class=promo>', '</section>')}{footer}</body>",
    ]
