"""The subset of the CSS cascade that controls text visibility and line breaks.

Supports tag, class, ID and attribute selectors with descendant and child combinators. Conflicting declarations
are resolved by ``!important``, then inline style, then specificity, then source order. Rules that depend on
browser state or on siblings (at-rules, pseudo-classes, ``+`` and ``~``) are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from slotwright.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)([^;]*)"
)
_IMPORTANT = re.compile(r"!\s*important")
_QUALIFIER = re.compile(
    r"""([.#][\w-]+)|\[([\w-]+)(?:(=)(?:"([^"]*)"|'([^']*)'|([\w-]+)))?\]"""
)
_COMPOUND = re.compile(rf"(\*|[\w-]*)((?:{_QUALIFIER.pattern})*)")

# Maps each property to (is_important, priority, value). Priority breaks ties between equally important declarations.
Declarations = dict[str, tuple[bool, tuple, str]]
# Priority is (is_inline, ID count, class and attribute count, tag count, rule index).
_INLINE = (True,)


@dataclass(eq=False)
class _SelectorIndex:
    """The compound selectors that can match next, each indexed by one of its simple selectors."""

    by_name: dict[str, dict[frozenset[str], _SelectorNode]] = field(
        default_factory=dict
    )

    def add(self, names: frozenset[str]) -> _SelectorNode:
        index_key = min(
            names, key=lambda name: (name[0] not in "#.[", name), default="*"
        )
        return self.by_name.setdefault(index_key, {}).setdefault(names, _SelectorNode())

    def matching(self, names: set[str]) -> Iterator[_SelectorNode]:
        for name in filter(self.by_name.__contains__, names):
            yield from (
                node
                for required_names, node in self.by_name[name].items()
                if required_names <= names
            )


@dataclass(eq=False)
class _SelectorNode:
    """A selector trie node, holding the declarations of selectors that end here and edges for those that continue."""

    declarations: Declarations = field(default_factory=dict)
    children: _SelectorIndex = field(default_factory=_SelectorIndex)
    descendants: _SelectorIndex = field(default_factory=_SelectorIndex)


@dataclass(frozen=True)
class Cascade:
    """The selectors an element can start or continue matching, passed to children to avoid revisiting ancestors."""

    at_any_depth: frozenset[_SelectorIndex]
    at_this_depth: frozenset[_SelectorIndex] = frozenset()

    @classmethod
    def of(cls, sheets: Iterable[str]) -> Cascade:
        root = _SelectorIndex()
        for rule_idx, (selectors, block) in enumerate(
            rule for sheet in sheets for rule in _parse_rules(sheet)
        ):
            declarations = _parse_declarations(block, ())
            for selector in selectors.split(",") if declarations else ():
                if path := _parse_selector(selector):
                    node = _SelectorNode(descendants=root)
                    for is_child, names in path:
                        node = (node.children if is_child else node.descendants).add(
                            names
                        )
                    priority = (
                        False,
                        *_specificity([name for _, names in path for name in names]),
                        rule_idx,
                    )
                    _merge_declarations(
                        node.declarations,
                        {
                            name: (decl[0], priority, decl[2])
                            for name, decl in declarations.items()
                        },
                    )
        return cls(frozenset([root] if root.by_name else []))

    def apply(self, element: Element) -> tuple[dict[str, str], Cascade]:
        """Return the element's cascaded values by property, and the cascade for its children."""
        declarations = _parse_declarations(element.attributes.get("style", ""), _INLINE)
        child_cascade = self
        if self.at_any_depth:
            names = _get_simple_selectors(element)
            matched_nodes = [
                node
                for index in self.at_any_depth | self.at_this_depth
                for node in index.matching(names)
            ]
            for node in matched_nodes:
                _merge_declarations(declarations, node.declarations)
            child_cascade = Cascade(
                self.at_any_depth.union(
                    node.descendants
                    for node in matched_nodes
                    if node.descendants.by_name
                ),
                frozenset(
                    node.children for node in matched_nodes if node.children.by_name
                ),
            )
        return {
            name: value for name, (_, _, value) in declarations.items()
        }, child_cascade


def _parse_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and declaration block of each top-level rule."""
    tokens = re.split("([{}])", _COMMENT.sub("", sheet))
    selector_stack = []
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            selectors = selector_stack.pop()
            if not selector_stack:
                # Strip pseudo-class arguments so that commas in e.g. :not(a, b, c) don't split the selector list.
                yield re.sub(r"\([^()]*\)", "()", selectors), text


def _parse_selector(selector: str) -> list[tuple[bool, frozenset[str]]]:
    """Return an (is_child, simple selectors) pair per compound selector, or an empty list if unsupported."""
    path = []
    for segment_idx, segment in enumerate(selector.split(">")):
        compounds = [_COMPOUND.fullmatch(compound) for compound in segment.split()]
        if not compounds or not all(compounds):
            return []
        for compound_idx, compound in enumerate(compounds):
            qualifiers = _QUALIFIER.findall(compound[2])
            names = {
                class_or_id or f"[{name.lower()}{''.join(value)}]"
                for class_or_id, name, *value in qualifiers
            }
            path.append(
                (
                    segment_idx > 0 and compound_idx == 0,
                    frozenset({compound[1].lower(), *names} - {"", "*"}),
                )
            )
    return path


def _get_simple_selectors(element: Element) -> set[str]:
    """Return the simple selectors that match the element."""
    attributes = element.attributes
    return {
        "*",
        element.tag,
        f"#{attributes.get('id', '')}",
        *(f".{name}" for name in attributes.get("class", "").split()),
        *(
            f"[{name}{suffix}]"
            for name, value in attributes.items()
            for suffix in ("", f"={value}")
        ),
    }


def _specificity(names: list[str]) -> tuple[int, int, int]:
    n_ids, n_classes = (
        sum(name[0] in prefixes for name in names) for prefixes in ("#", ".[")
    )
    return n_ids, n_classes, len(names) - n_ids - n_classes


def _parse_declarations(block: str, priority: tuple) -> Declarations:
    declarations: Declarations = {}
    for name, value, suffix in _DECLARATION.findall(block.lower()):
        is_important = bool(_IMPORTANT.search(suffix))
        if is_important or name not in declarations or not declarations[name][0]:
            declarations[name] = (is_important, priority, value)
    return declarations


def _merge_declarations(target: Declarations, source: Declarations) -> None:
    for name, declaration in source.items():
        target[name] = max(target.get(name, declaration), declaration)
