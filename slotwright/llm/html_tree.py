"""A lenient HTML tree builder that inserts omitted optional tags and ignores misplaced ones.

It follows the parts of the HTML standard that determine which block each piece of text belongs to, and runs
in linear time regardless of nesting.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Tag names grouped by their role in the HTML standard.
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
LISTS = set("dir menu ol ul".split())
CELLS = {"td", "th"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
TABLE_PARTS = {"caption", "colgroup", "tr", *ROW_GROUPS, *CELLS}
BLOCKS = (
    HEADINGS
    | LISTS
    | set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)
# Scope boundaries: a tag inside one of these cannot close an element outside it.
SCOPE = {"caption", "object", "table", "template", *CELLS}
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_ENDS = {
    "li": ({"li"}, SCOPE | LISTS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, SCOPE | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, SCOPE | {"ruby"})),
    **dict.fromkeys(["option", "optgroup"], ({"option"}, SCOPE | {"select"})),
    **dict.fromkeys(CELLS, ({"caption", "colgroup", *CELLS}, {"table"})),
    "tr": ({"caption", "colgroup", "tr"}, {"table"}),
    **dict.fromkeys(
        ["caption", "colgroup", *ROW_GROUPS],
        ({"caption", "colgroup", *ROW_GROUPS}, {"table"}),
    ),
}
# Maps a start tag to (allowed parents, parent to insert if none is open).
IMPLIED_PARENTS = {
    "td": ({"tr"}, "tr"),
    "th": ({"tr"}, "tr"),
    "tr": (ROW_GROUPS, "tbody"),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT
}
# Numeric references this long are not valid code points and can exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    # True if the end tag was seen while a nested block was open. Closing is deferred until that block closes.
    ended: bool = False


class Tree:
    """A parsed HTML page, with its ``root`` element and the text of its style sheets."""

    def __init__(self, html: str) -> None:
        self.root = Element("")
        self.style_sheets: list[str] = []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._read(
            html.removeprefix("\ufeff")
            .replace("\0", "")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
        )

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
                if attributes.endswith("/") and self._depth(["svg", "math"]):
                    self._end(tag)
                elif tag in RAW_TEXT:
                    text = html[
                        position : _RAW_TEXT_ENDS[tag].search(html, position).start()
                    ]
                    self._add_text(text, escaped=tag == "textarea")
                    position += len(text)
                    is_inert = (
                        self._open[-1].attributes.get("media") == "print"
                        or self._depths["template"]
                    )
                    if tag == "style" and not is_inert:
                        self.style_sheets.append(text)
        self._add_text(html[position:])

    def _add_text(self, text: str, escaped: bool = True) -> None:
        if escaped and "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        if text:
            self._open[-1].children.append(text)

    def _start(self, tag: str, attributes: str = "") -> None:
        # <head> can be ignored: its valid children are already hidden, and any other content starts the body.
        if tag == "head" or (tag in TABLE_PARTS and not self._depths["table"]):
            return
        if tag in BLOCKS:
            self._close(["p"], SCOPE)
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close(HEADINGS, SCOPE)
        if tag in TABLE_PARTS:
            allowed_parents, implied_parent = IMPLIED_PARENTS.get(
                tag, (["table"], "table")
            )
            if self._depth(allowed_parents) < self._depth(["table"]):
                self._start(implied_parent)
            self._close_from(self._depth(allowed_parents) + 1)

        attribute_matches = (
            reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
        )
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in attribute_matches}
        )
        self._open[-1].children.append(element)
        if tag not in VOID:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if tag == self._open[-1].tag:
            self._close_from(len(self._open) - 1)
        elif tag == "br":
            self._start(tag)
        elif tag == "table" or tag in TABLE_PARTS:
            self._close([tag], ["table"])
        elif tag in BLOCKS or tag in SCOPE:
            if (
                not self._close(HEADINGS if tag in HEADINGS else [tag], SCOPE)
                and tag == "p"
            ):
                self._open[-1].children.append(Element(tag))
        elif (
            self._depths[tag]
            and not self._close([tag], BLOCKS | SCOPE)
            and self._depth([tag]) > self._depth(SCOPE)
        ):
            self._open[self._depth([tag])].ended = True

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching one of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._depth(tags)
        in_scope = depth > 0 and depth >= self._depth(boundary_tags)
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1].ended:
            self._depths[self._open.pop().tag].pop()
