"""Expressions that extract values from HTML columns.

Regular expressions cannot handle nesting and real pages are not valid XML, so pages are parsed in Arrow UDFs with the
standard library's HTML parser. The UDFs only extract raw strings; further parsing is left to Spark expressions.
"""

import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Any
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag and optionally by CSS class and `name`. Extracts `attribute` if set, otherwise text."""

    tag: str
    css_class: str | None = None
    name: str | None = None
    attribute: str | None = None

    def matches(self, element: Element) -> bool:
        return (
            element.tag == self.tag.lower()
            and (
                self.css_class is None
                or self.css_class in element.get("class", "").split()
            )
            and (self.name is None or self.name == element.get("name"))
        )

    def first_value(self, elements: Iterator[Element] | list[Element]) -> str | None:
        element = next(filter(self.matches, elements), None)
        if element is None:
            return None
        return (
            element.get(self.attribute.lower())
            if self.attribute
            else _extract_text(element)
        )


class _PageParser(HTMLParser):
    """Builds an element tree. Unclosed elements end with their parent or the page; unmatched end tags are ignored."""

    def read(self, html: str) -> Element:
        self.tree, self.open_tags, self.open_counts = TreeBuilder(), [], Counter()
        self.handle_starttag("#page", [])
        self.feed(html)
        self.close()
        self.handle_endtag("#page")
        return self.tree.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tree.start(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open_tags.append(tag)
        self.open_counts[tag] += 1
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self.open_counts[tag] and closed_tag != tag:
            closed_tag = self.open_tags.pop()
            self.open_counts[closed_tag] -= 1
            self.tree.end(closed_tag)

    def handle_data(self, data: str) -> None:
        if self.open_tags[-1] != "script":
            self.tree.data(data)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Treat an unterminated comment as extending to the end of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` as browsers do; the base class raises on most of its forms."""
        return self.parse_bogus_comment(i, report)


def _extract_text(element: Element) -> str:
    return "".join(element.itertext()).strip()


def _get_block_elements(block: Element, selector: Selector) -> list[Element]:
    """Return the descendants of `block` in document order, skipping nested blocks that match `selector`."""
    descendants, stack = [], list(reversed(block))
    while stack:
        element = stack.pop()
        if not selector.matches(element):
            descendants.append(element)
            stack.extend(reversed(element))
    return descendants


def _parse_pages(
    html: Column | str, extract: Callable[[Element], Any], return_type: pa.DataType
) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def read_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract(_PageParser().read(page or "")) for page in pages.to_pylist()],
            return_type,
        )

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and parse each page twice.
    return read_pages.asNondeterministic()(html)


def first_value(html: Column | str, selector: Selector) -> Column:
    """Extract the value of the first element matching `selector`, or null if there is no match."""
    return _parse_pages(
        html, lambda page: selector.first_value(page.iter()), pa.string()
    )


def table_rows(html: Column | str, css_class: str) -> Column:
    """Extract the cell text of each row, including the header, from the first table with `css_class`."""
    table_selector = Selector("table", css_class)
    row_selector = Selector("tr")

    def extract_rows(page: Element) -> list[list[str]]:
        rows = next(filter(table_selector.matches, page.iter()), Element("table")).iter(
            "tr"
        )
        return [
            [
                _extract_text(cell)
                for cell in _get_block_elements(row, row_selector)
                if cell.tag in ("td", "th")
            ]
            for row in rows
        ]

    return _parse_pages(html, extract_rows, pa.list_(pa.list_(pa.string())))


def extract_page_blocks(
    html: Column | str,
    header: Selector,
    block: Selector,
    fields: Mapping[str, Selector],
) -> Column:
    """Extract a struct of the page's `header` value and its `blocks`, each holding the first match for every field."""

    def extract_blocks(page: Element) -> dict[str, Any]:
        contents = (
            _get_block_elements(element, block)
            for element in filter(block.matches, page.iter())
        )
        blocks = [
            {name: selector.first_value(elements) for name, selector in fields.items()}
            for elements in contents
        ]
        return {"header": header.first_value(page.iter()), "blocks": blocks}

    block_type = pa.struct(dict.fromkeys(fields, pa.string()))
    return _parse_pages(
        html,
        extract_blocks,
        pa.struct({"header": pa.string(), "blocks": pa.list_(block_type)}),
    )
