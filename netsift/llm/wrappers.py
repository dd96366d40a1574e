"""Extract the main text of pages with wrappers inferred from pages of the same host.

A page is a sequence of text blocks, each with the path of elements around it.
Pages of a host come from few templates, so their sequences align: a block in
all pages is required, one in some is optional, a run of one path is a repeated
group, and a text that differs from page to page is a slot.  Aligning a host's
pages one after the other yields its wrapper, a regular expression without
alternatives.  A group whose text is the same on all these pages is fixed text of
the template.  A page's main text is what stands in content slots.

Other texts of the template come and go.  They are counted over all pages of a
host: they stand beside different content on a large share of them.  Copies of a
page have the same content, so they count once here and in the wrapper.

A heading or label can be the same on every page and still belong to the article,
such as "Ingredients".  It stays if text of the page's own follows it.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.session import materialize

# Pages of a host to infer its wrapper from, at most.
SAMPLE_PAGES = 10
# A text is part of the template if it stands beside this many different contents at least,
# and beside this share of all different contents of the host.
CONSTANT_PAGES, CONSTANT_SHARE = 3, 0.5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)>|<[!?][^>]*>", re.S
)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = frozenset("script style textarea title noscript template iframe".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
# Elements and name parts of classes, ids and roles that hold no main text.
_ASIDE = frozenset("head nav aside footer form button select option menu dialog svg canvas object video audio".split()) | _RAW
_ASIDE_NAMES = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice notices popup promo
    promotion related replies reply search share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# Name parts that only say what shape such an element has.
_SHAPES = frozenset(
    """area bar block body bottom box button buttons container content entry form header icon icons inner item items left link
    links list main outer panel post posts right row section slot text thread title top unit widgets wrap wrapper""".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption legend summary label".split())
_MAIN = frozenset(["article", "main"])
# Elements that an opening tag ends although no closing tag has come.
_ENDS_P = frozenset(
    """address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu
    nav ol p pre section table ul""".split()
)
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    """A stretch of text between block elements."""

    path: str
    text: str
    aside: bool
    main: bool


def _beside(parts: list[str]) -> bool:
    """Whether a name such as ``comment-list`` or ``top-ad`` marks an aside; ``share-price`` doesn't."""
    marks = [x in _ASIDE_NAMES for x in parts]
    return any(marks) and (marks[-1] or all(mark or x in _SHAPES for mark, x in zip(marks, parts)))


def _label(name: str, rest: str) -> tuple[str, bool]:
    """An element's name with its classes, and whether its names mark it as beside the main text."""
    named = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(rest)} if rest else {}
    names = [re.findall("[a-z]+", x) for value in named.values() for x in value.lower().split()]
    classes = ".".join(sorted(named.get("class", "").lower().split()))
    return f"{name}.{classes}" if classes else name, any(map(_beside, names))


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order, with references decoded and white space collapsed."""
    stack: list[tuple[str, str, bool, bool]] = []  # name, label, aside, in main content
    held: list[str] = []

    def block() -> Iterator[Block]:
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            around = [x for x in stack if x[0] not in _INLINE]
            aside, main = (around[-1][2], around[-1][3]) if around else (False, False)
            yield Block("/".join(x[1] for x in around), text, aside or any(x[2] for x in stack), main)

    at = 0
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            held.append(html.unescape(page[at : found.start()]))
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            yield from block()
        if found["close"]:
            names = [x[0] for x in stack]
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name) :]
            continue
        if name in _RAW:
            end = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
            close = page.find(">", end.end()) if end else -1
            at = close + 1 if close >= 0 else len(page)
            continue
        if name in _EMPTY:
            continue
        names = [x[0] for x in stack]
        if name in _ENDS_P and "p" in names:
            del stack[len(names) - 1 - names[::-1].index("p") :]
        elif name in _SIBLINGS:
            for i in range(len(names) - 1, -1, -1):
                if names[i] in _SIBLINGS[name]:
                    del stack[i:]
                    break
                if names[i] in ("ul", "ol", "dl", "table", "select"):
                    break
        label, named_aside = _label(name, found["rest"])
        outer = stack[-1] if stack else ("", "", False, False)
        main = outer[3] or name in _MAIN
        beside = name in _ASIDE or named_aside and name not in ("html", "body") or name == "header" and not main
        stack.append((name, label, outer[2] or beside, main))
    if at < len(page):
        held.append(html.unescape(page[at:]))
    yield from block()


def _folded(page: list[Block]) -> list[dict]:
    """A page's wrapper of its own: runs of one path become one repeated group."""
    parts: list[dict] = []
    for b in page:
        if parts and parts[-1]["path"] == b.path:
            parts[-1] |= {"repeated": True, "text": None}
        else:
            parts.append({"path": b.path, "optional": False, "repeated": False, "aside": b.aside, "main": b.main, "text": b.text})
    return parts


def _aligned(wrapper: list[dict], page: list[dict]) -> list[dict]:
    """The wrapper that also accepts ``page``: groups that only one side has become optional."""
    out: list[dict] = []
    matcher = SequenceMatcher(None, [x["path"] for x in wrapper], [x["path"] for x in page], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            for old, new in zip(wrapper[a:b], page[c:d]):
                text = old["text"] if old["text"] == new["text"] else None
                out.append(old | {"repeated": old["repeated"] or new["repeated"], "text": text})
        else:
            out += [x | {"optional": True} for x in (*wrapper[a:b], *page[c:d])]
    return out


def infer(pages: list[str]) -> list[dict]:
    """The wrapper of pages of one host: its groups in order, with the text of those where it is fixed.

    Pages with the same content count once.  Fewer than ``CONSTANT_PAGES``
    different ones don't tell fixed text from content.
    """
    distinct = {next(template_evidence(page))[1]: page for page in reversed(pages)}
    wrapper: list[dict] = []
    for i, page in enumerate(reversed(distinct.values())):
        parts = _folded(list(blocks(page)))
        wrapper = _aligned(wrapper, parts) if i else parts
    if len(distinct) < CONSTANT_PAGES:
        return [x | {"text": None} for x in wrapper]
    return [x | {"text": None} if x["optional"] else x for x in wrapper]


@lru_cache(maxsize=256)
def _slots(wrapper: str) -> tuple[bool, dict[str, bool], frozenset[tuple[str, str]]]:
    """Whether the host's template has a main element, for each path whether it is a content slot, and fixed texts."""
    groups = json.loads(wrapper)
    has_main = any(x["main"] and not x["aside"] for x in groups)
    slots: dict[str, bool] = {}
    for x in groups:
        slots[x["path"]] = slots.get(x["path"], False) or (not x["aside"] and (x["main"] or not has_main))
    return has_main, slots, frozenset((x["path"], x["text"]) for x in groups if x["text"])


def _digest(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def template_evidence(page: str) -> Iterator[tuple[int | None, int]]:
    """``(text, content)`` digests of every text that may be content, and ``(None, content)`` of the page.

    The two longest texts stand for a page's content, and the two longest others
    for what a text stands beside.  So copies that differ in a date or a counter
    still have the same content.
    """
    found = [b for b in blocks(page) if not b.aside]
    if any(b.main for b in found):
        found = [b for b in found if b.main]
    longest = sorted({b.text for b in found}, key=lambda t: (-len(t), t))[:3]
    yield None, _digest(*longest[:2])
    for path, text in {(b.path, b.text) for b in found}:
        yield _digest(path, text), _digest(*[t for t in longest if t != text][:2])


def main_text(page: str, wrapper: str, constant: frozenset[int] = frozenset()) -> str:
    """Texts of a page in its wrapper's content slots, one block a line, without fixed and ``constant`` ones.

    A path that the wrapper lacks counts as a slot of the page's own, judged by
    the elements around it.  A page without any main element, in a host that has
    them, is read as a page of a host without.
    """
    found = list(blocks(page))
    has_main, slots, fixed = _slots(wrapper)
    own_main = any(b.main and not b.aside for b in found)
    kept: list[str] = []
    headings: list[str] = []  # of the template, until text of the page follows
    for b in found:
        content = slots.get(b.path)
        if content is None or has_main != own_main or b.aside:
            content = not b.aside and (b.main or not own_main)
        if not content:
            continue
        heading = not _HEADINGS.isdisjoint(x.partition(".")[0] for x in b.path.split("/")[-1:])
        if (b.path, b.text) in fixed or constant and _digest(b.path, b.text) in constant:
            headings = [*headings, b.text] if heading else headings
        else:
            kept += [*headings, b.text]
            headings = []
    return "\n".join(kept)


def host(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` for every host of ``pages(page_id, url, html)``; the wrapper is JSON.

    A host's pages are sampled by a hash of their ids, so a host with very many
    pages costs no more than others.
    """
    known = pages.filter("html is not null").select(host().alias("host"), "page_id")
    order = Window.partitionBy("host").orderBy(F.xxhash64("page_id"), "page_id")
    ids = known.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= SAMPLE_PAGES).select("page_id").distinct()
    ids = materialize(ids, "sampled-pages")  # so that Spark knows how few they are when it joins them
    sample = pages.join(ids, "page_id", "left_semi").select(host().alias("host"), "page_id", "html")

    def wrapper(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.sort_values(["page_id", "html"])["html"].dropna().tolist()[:SAMPLE_PAGES]
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(infer(texts), ensure_ascii=False)]})

    return sample.groupBy("host").applyInPandas(wrapper, "host string, wrapper string")


def host_constants(pages: DataFrame) -> DataFrame:
    """``(host, constant)``: digests of the texts that belong to a host's template, from all its pages.

    Texts on a fixed share of a host's pages are at most a few times as many as
    a page has, so a host's list stays short however many pages it has.
    """

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, *x) for h, p in zip(batch.column("host").to_pylist(), batch.column("html")) for x in template_evidence(p.as_py())]
            columns = list(zip(*rows)) or [(), (), ()]
            kinds = pa.string(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], ["host", "text", "content"])

    known = pages.filter("html is not null").select(host().alias("host"), "html")
    seen = known.mapInArrow(evidence, "host string, text long, content long").distinct()
    counts = seen.groupBy("host", "text").count().filter(F.col("count") >= CONSTANT_PAGES)
    counts = materialize(counts, "text-counts")
    totals = counts.filter("text is null").select("host", F.col("count").alias("total"))
    constant = counts.filter("text is not null").join(totals, "host").filter(F.col("count") >= CONSTANT_SHARE * F.col("total"))
    return constant.groupBy("host").agg(F.collect_list("text").alias("constant"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    A null or empty page has an empty text.  Pages without a host share a wrapper.
    """
    wrappers = materialize(host_wrappers(pages).join(host_constants(pages), "host", "left"), "wrappers")

    @F.arrow_udf("string")
    def extract(page: pa.Array, wrapper: pa.Array, constant: pa.Array) -> pa.Array:
        rows = zip(page, wrapper, constant)
        return pa.array((main_text(p.as_py() or "", w.as_py() or "[]", frozenset(c.as_py() or ())) for p, w, c in rows), pa.string())

    joined = pages.select("page_id", "url", "html", host().alias("host")).join(wrappers, "host", "left")
    return joined.select("page_id", "url", extract("html", "wrapper", "constant").alias("text"))
