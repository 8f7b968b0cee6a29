"""Split web pages into text blocks, each with the path of elements that hold it."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Elements that are part of a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TOKEN = re.compile(
    r"""(?six)
    <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|template|noscript|iframe|textarea)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)
    | <[!?][^>]*+>
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)>
    """
)
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    path: tuple[str, ...]  # elements from the outermost in, each as its tag and the words of its names
    text: str
    link_chars: int = 0


def element(tag: str, rest: str) -> str:
    names = " ".join(a or b or c for a, b, c in NAMES.findall(rest)) if "=" in rest else ""
    return " ".join([tag, *(w.lower() for w in WORDS.findall(names))])


def page_blocks(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page, in page order; a null page has none.

    Character references are decoded and white space becomes single spaces.
    Elements that are never closed end with the element around them.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    texts: list[str] = []
    links, in_link, at = 0, False, 0

    def add(text: str) -> None:
        nonlocal links
        if text:
            texts.append(text)
            links += len(text) * in_link

    def close() -> None:
        nonlocal links
        joined = "".join(texts)
        text = " ".join((html.unescape(joined) if "&" in joined else joined).split())
        if text:
            blocks.append(Block(tuple(e for _, e in stack), text, min(links, len(text))))
        texts.clear()
        links = 0

    page = page or ""
    for m in TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not m["end"]
            elif tag == "br":
                texts.append(" ")
            continue
        close()
        in_link = False
        if m["end"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID and not m["rest"].endswith("/"):
            if stack and stack[-1][0] == tag and tag in ("p", "li", "option", "dt", "dd", "tr", "td", "th"):
                stack.pop()
            stack.append((tag, element(tag, m["rest"])))
    add(page[at:])
    close()
    return blocks
