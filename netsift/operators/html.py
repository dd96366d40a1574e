"""One parsing pass over stored HTML: page text plus an element table.

Each page is tokenised once, in a Python worker, with the standard library's
``html.parser``.  The pass returns, per page,

* ``text``: every text node in document order (script and style contents,
  comments and the doctype left out; character references decoded as HTML5
  does, legacy ones without ``;`` included), joined by a separator;
* ``elements``: one struct per element with its document-order position
  ``pos``, the position ``end`` of its last descendant, its ``parent`` and
  ``depth``, the tag, its attributes, and the character range ``t0``-``t1``
  of its text inside ``text``.

Every extractor (links, images, videos, headings, cards, captions) is then a
plain DataFrame job over these rows: ``filter`` on tags and classes, ancestor
tests as range conditions on ``pos``/``end``, and element texts taken with
``substring`` only for the elements that were chosen.  Filters and column
pruning must happen before the pass: Catalyst cannot push them through it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

import pandas as pd

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.session import small_batches

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul li".split()
)
# Elements whose text is not page text.
HIDDEN_TAGS = frozenset(("script", "style"))
# Containers that bound the implicit closing of list items and paragraphs.
SCOPE_TAGS = frozenset("ul ol table td th body html div section article".split())

ELEMENT_TYPE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("t0", T.IntegerType()),
        T.StructField("t1", T.IntegerType()),
    ]
)

_ARROW_ELEMENT = pa.struct(
    [
        ("pos", pa.int32()),
        ("end", pa.int32()),
        ("parent", pa.int32()),
        ("depth", pa.int32()),
        ("tag", pa.string()),
        ("attrs", pa.map_(pa.string(), pa.string())),
        ("t0", pa.int32()),
        ("t1", pa.int32()),
    ]
)


class _PageParser(HTMLParser):
    """Collects text nodes and an element list for one document."""

    def __init__(self, separator: str, keep_elements: bool):
        super().__init__(convert_charrefs=True)
        self.sep = separator
        self.keep = keep_elements
        self.parts: list[str] = []
        self.length = 0
        self.open_node = False  # the last text part may still grow
        self.stack: list[list] = []  # open elements, as mutable element records
        self.elements: list[list] = []
        self.hidden = 0

    # text -----------------------------------------------------------------
    def handle_data(self, data: str) -> None:
        if self.hidden or not data:
            return
        if self.open_node:
            self.parts.append(data)
            self.length += len(data)
            return
        if self.parts and self.sep:
            self.parts.append(self.sep)
            self.length += len(self.sep)
        self.parts.append(data)
        self.length += len(data)
        self.open_node = True

    # elements -------------------------------------------------------------
    def _start(self, tag: str, attrs, void: bool) -> None:
        self.open_node = False
        if tag == "li":
            self._close_implied("li")
        elif tag in CLOSES_P:
            self._close_implied("p")
        if tag in HIDDEN_TAGS and not void:
            self.hidden += 1
        if not self.keep and tag not in HIDDEN_TAGS:
            return
        amap: dict[str, str] = {}
        for name, value in attrs:
            if name not in amap:
                amap[name] = "" if value is None else value
        parent = self.stack[-1][0] if self.stack else -1
        pos = len(self.elements)
        rec = [pos, pos, parent, len(self.stack), tag, amap, self.length, self.length]
        self.elements.append(rec)
        if not void:
            self.stack.append(rec)

    def _close_implied(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            name = self.stack[i][4]
            if name == tag:
                self._pop_to(i)
                return
            if name in SCOPE_TAGS:
                return

    def _pop_to(self, index: int) -> None:
        last = len(self.elements) - 1
        while len(self.stack) > index:
            rec = self.stack.pop()
            rec[1] = last
            rec[7] = self.length
            if rec[4] in HIDDEN_TAGS:
                self.hidden = max(0, self.hidden - 1)

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, True)

    def handle_endtag(self, tag):
        self.open_node = False
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][4] == tag:
                self._pop_to(i)
                return

    def handle_comment(self, data):
        self.open_node = False

    def handle_decl(self, decl):
        self.open_node = False

    def handle_pi(self, data):
        self.open_node = False

    def unknown_decl(self, data):
        self.open_node = False

    def finish(self) -> None:
        self.close()
        self._pop_to(0)


def parse_page(html: str | None, separator: str = "", keep_elements: bool = True):
    """Text and element records of one document (``None`` stays ``None``)."""
    if html is None:
        return None, None
    parser = _PageParser(separator, keep_elements)
    parser.feed(html)
    parser.finish()
    text = "".join(parser.parts)
    if not keep_elements:
        return text, None
    return text, parser.elements


def page_text_value(html: str | None, separator: str = "") -> str | None:
    """Plain text of one document, as the page pass computes it."""
    return parse_page(html, separator, keep_elements=False)[0]


_WITH_HOST = re.compile(r"([^:/?#]+://[^/?#]*)(/[^?#]*)(.*)", re.S)


def _without_dots(path: str) -> str:
    """A path with its '.' and '..' segments worked out."""
    parts = path.split("/")
    out: list[str] = []
    for part in parts:
        if part == "..":
            del out[max(1, len(out) - 1) :]
        elif part != ".":
            out.append(part)
    if parts[-1] in (".", ".."):
        out.append("")
    return "/".join(out)


def resolve_reference(base: str | None, href: str | None) -> str | None:
    """RFC 3986 resolution of ``href`` against ``base``; fragments are kept."""
    if base is None or href is None:
        return None
    page = urldefrag(base).url
    if href == "":
        return page
    if href.startswith("?"):
        return page.partition("?")[0] + href
    try:
        target = urljoin(base, href)
    except ValueError:
        return None
    found = _WITH_HOST.fullmatch(target)
    return found[1] + _without_dots(found[2]) + found[3] if found else target


def _records(batch: pa.RecordBatch, carried: list[str], separator: str, keep: bool):
    htmls = batch.column("html").to_pylist()
    texts, elems = [], []
    for h in htmls:
        text, elements = parse_page(h, separator, keep)
        texts.append(text)
        if elements is None:
            elems.append(None)
        else:
            elems.append(
                [
                    {
                        "pos": e[0], "end": e[1], "parent": e[2], "depth": e[3], "tag": e[4],
                        "attrs": list(e[5].items()), "t0": e[6], "t1": e[7],
                    }
                    for e in elements
                ]
            )
    cols = [*(batch.column(name) for name in carried), pa.array(texts, pa.string())]
    names = [*carried, "text"]
    if keep:
        cols.append(pa.array(elems, pa.list_(_ARROW_ELEMENT)))
        names.append("elements")
    return pa.RecordBatch.from_arrays(cols, names)


def parse_pages(
    pages: DataFrame, key: str = "snap_id", separator: str = "", elements: bool = True
) -> DataFrame:
    """Run the page pass over ``pages(key, ..., html)``.

    Returns ``(key, ..., text, elements)`` (``elements`` only when asked for).
    All other columns pass through, so that nothing has to be joined back to
    the page's text; filter rows and drop unused columns before calling this.
    """
    small_batches(pages.sparkSession)
    carried = [key, *(name for name in pages.columns if name not in (key, "html"))]
    fields = [*(T.StructField(name, pages.schema[name].dataType) for name in carried), T.StructField("text", T.StringType())]
    if elements:
        fields.append(T.StructField("elements", T.ArrayType(ELEMENT_TYPE)))
    schema = T.StructType(fields)

    def run(batches):
        for batch in batches:
            # Bound the rows per output batch: long pages make large element lists.
            step = 128
            for start in range(0, batch.num_rows, step):
                yield _records(batch.slice(start, step), carried, separator, elements)

    return pages.select(*carried, "html").mapInArrow(run, schema)


def element_text(text: Column | str, element: Column) -> Column:
    """Text of one element, cut out of the page text by its character range."""
    text = F.col(text) if isinstance(text, str) else text
    return F.substring(text, element["t0"] + 1, element["t1"] - element["t0"])


def has_class(attrs: Column, name: str) -> Column:
    """True when the ``class`` attribute lists ``name`` (white-space separated)."""
    return F.array_contains(F.split(F.coalesce(attrs["class"], F.lit("")), r"\s+"), name)


def explode_elements(parsed: DataFrame, key: str, keep=None, text: bool = True) -> DataFrame:
    """One row per chosen element: ``key, pos, end, parent, depth, tag, attrs[, etext]``.

    ``keep`` is a predicate over an element struct ``e`` and is applied inside
    the array before exploding, so only chosen elements become rows and only
    their texts are cut out of the page text.
    """
    arr = F.col("elements")
    if keep is not None:
        arr = F.filter(arr, keep)
    if text:
        arr = F.transform(
            arr, lambda e: e.withField("etext", element_text(F.col("text"), e))
        )
    out = parsed.select(key, F.explode(arr).alias("e")).select(key, "e.*")
    return out.drop("t0", "t1")


def resolve_udf():
    """``resolve(base, href)`` as a vectorised pandas UDF."""
    @F.pandas_udf(T.StringType())
    def resolve(base: pd.Series, href: pd.Series) -> pd.Series:
        return pd.Series(
            [resolve_reference(b, h) for b, h in zip(base, href)], dtype=object
        )

    return resolve
