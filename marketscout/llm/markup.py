"""Reads HTML, however untidy, into a tree of blocks with their texts."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title|iframe|xmp|noframes|noembed)\b.*?(?:</(?P=raw)\s*+>|\Z)
    |<[!?][^>]*+(?:>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMED = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

#: Elements that run along in a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening element ends, when its own end tag was left out.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}

#: Elements that never hold an article's text.
ASIDE = frozenset(
    "head nav footer aside form dialog menu noscript template svg canvas audio video object select button".split()
)
#: First or last words of class names, ids and roles of what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs pagination pager footer contentinfo sidebar aside complementary widget comment "
    "comments disqus respond replies cookie cookies consent notice alert popup modal overlay newsletter subscribe "
    "signup share sharing social related recommended login search".split()
)
#: The same for what may head a page as well as its article.
HEADERS = frozenset(["header", "masthead"])

#: Elements below this many others count as part of the one above them.
DEEPEST = 100


@dataclass(slots=True)
class Block:
    """An element with blocks inside, or (``name`` "#") a text between two block borders."""

    name: str
    inside: list[Block] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    linked: int = 0


def _surrounds(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main", "article"):
        return False
    for key, *values in _NAMED.findall(attributes):
        if key.lower() == "hidden":
            return True
        for label in "".join(values).lower().split():
            parts = re.split("[-_]+", label)
            if parts[0] in ("has", "with", "no", "without"):
                continue
            ends = {parts[0], parts[-1]}
            if ends & SURROUNDINGS or (ends & HEADERS and not in_article):
                return True
    return False


def read_page(html: str) -> Block:
    """The blocks of a page, without those that by their names surround an article.

    Texts have their character references decoded and single spaces for white
    space and line breaks.  Forgotten end tags are added as browsers do.
    """
    page = Block("page")
    names, blocks, hidden = ["page"], [page], [False]
    runs: list[str] = []
    linked = at = 0
    in_link = False

    def end_text() -> None:
        nonlocal linked
        text = " ".join("".join(runs).split())
        if text and not hidden[-1]:
            blocks[-1].inside.append(Block("#", text=text, chars=len(text), linked=min(linked, len(text))))
        runs.clear()
        linked = 0

    def add_text(raw: str) -> None:
        nonlocal linked
        if raw:
            runs.append(unescape(raw))
            linked += len(runs[-1]) if in_link else 0

    def close() -> None:
        names.pop(), blocks.pop(), hidden.pop()

    for token in _TOKEN.finditer(html):
        add_text(html[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not token["end"]
            elif name == "br":
                runs.append(" ")
            continue
        end_text()
        in_link = False
        if token["end"]:
            if name in names:
                while names[-1] != name:
                    close()
                close()
        elif name not in VOID:
            while names[-1] == "p" or names[-1] in _ENDS.get(name, ()):
                close()
            gone = hidden[-1] or _surrounds(name, token["more"], "article" in names or "main" in names)
            block = blocks[-1]
            if len(blocks) <= DEEPEST and not gone:
                block = Block(name)
                blocks[-1].inside.append(block)
            names.append(name), blocks.append(block), hidden.append(gone)
    add_text(html[at:])
    end_text()
    return page
