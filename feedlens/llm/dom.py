"""A small HTML reader: the block elements of a page and their runs of text."""

from __future__ import annotations

import re
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/<>]*)(?P<attrs>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg",
          "iframe", "object", "math", "canvas", "audio", "video"}
#: Elements that stand within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements without content; those that end a line count as white space.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
#: Open elements that a new element of the given name ends.
_ENDED_BY = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"},
             "tr": {"p", "td", "th", "tr"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}}


class Block:
    """A block element: its place in the tree and what its own text is like."""

    __slots__ = ("tag", "names", "parent", "depth", "chars", "link_chars", "stops")

    def __init__(self, tag: str, names: str, parent: int, depth: int):
        self.tag, self.names, self.parent, self.depth = tag, names, parent, depth
        self.chars = self.link_chars = self.stops = 0


def read_page(html: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """Block elements, each after its parent, and (block, text) in page order.

    Character references are decoded, white space is collapsed, and elements
    left open end where HTML says they do.
    """
    blocks, runs = [Block("page", "", -1, 0)], []
    stack, buffer = [0], []
    linked, link_chars = 0, 0

    def flush():
        nonlocal link_chars
        text = " ".join("".join(buffer).split()) if buffer else ""
        buffer.clear()
        if text:
            block = blocks[stack[-1]]
            block.chars += len(text)
            block.link_chars += min(link_chars, len(text))
            block.stops += text.count(". ") + text.count(", ") + (text[-1] in ".!?")
            runs.append((stack[-1], text))
        link_chars = 0

    at, size = 0, len(html)
    while at < size:
        match = _TOKEN.match(html, at)
        at = match.end()
        tag = match["tag"]
        if tag is None:
            text = match[0]
            if text[0] != "<" or text == "<":
                text = unescape(text) if "&" in text else text
                buffer.append(text)
                if linked:
                    link_chars += len(text.strip())
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                linked = not match["close"]
        elif tag in VOID:
            if tag in ("br", "hr"):
                buffer.append(" ")
        elif tag in HIDDEN:
            if not match["close"] and not match["attrs"].endswith("/"):
                end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else size
        else:
            flush()
            linked = False
            if match["close"]:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if blocks[stack[k]].tag == tag), 0)
                if depth:
                    del stack[depth:]
                continue
            ended = _ENDED_BY.get(tag, {"p"})
            while blocks[stack[-1]].tag in ended:
                stack.pop()
            names = " ".join("".join(x) for x in _NAMES.findall(match["attrs"])).lower() if match["attrs"] else ""
            blocks.append(Block(tag, names, stack[-1], len(stack)))
            stack.append(len(blocks) - 1)
    flush()
    return blocks, runs
