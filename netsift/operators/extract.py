"""Extractors over the element table of the page pass.

Every job here starts from ``parse_pages(...)`` rows ``(snap_id, url, text,
elements)`` and works with JVM expressions: element arrays are filtered with
higher-order functions before anything is exploded, ancestors are found by
walking ``parent`` pointers inside the array (an element's ``pos`` is its
index), and document-order rules ("nearest before") are windows partitioned
by page.  A page is bounded in size, so per-page windows never gather an
unbounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.functions.text import WHITE_SPACE, ustrip
from netsift.operators.html import element_text, has_class, resolve_udf
from netsift.session import materialize

VIDEO_SUFFIXES = (".mp4", ".webm", ".m3u8", ".mpd")


def _attr(e: Column, name: str) -> Column:
    return e["attrs"][name]


def _nonempty(c: Column) -> Column:
    return F.when(c.isNotNull() & (F.length(c) > 0), c)


def element_at_pos(elements: Column, pos: Column) -> Column:
    """The element whose ``pos`` is ``pos`` (elements are stored in position order)."""
    return F.when(pos >= 0, F.try_element_at(elements, pos + 1))


def nearest_ancestor(elements: Column, e: Column, pred) -> Column:
    """``pos`` of the nearest ancestor of ``e`` satisfying ``pred``, else -1.

    Walks the ``parent`` chain inside the page's element array with
    ``aggregate``, one step per level.
    """
    steps = F.sequence(F.lit(1), F.greatest(e["depth"], F.lit(1)))
    init = F.struct(e["parent"].alias("cur"), F.lit(-1).alias("found"))

    def step(acc, _i):
        node = element_at_pos(elements, acc["cur"])
        hit = (acc["found"] < 0) & (acc["cur"] >= 0) & F.coalesce(pred(node), F.lit(False))
        return F.struct(
            F.coalesce(node["parent"], F.lit(-1)).alias("cur"),
            F.when(hit, acc["cur"]).otherwise(acc["found"]).alias("found"),
        )

    return F.aggregate(steps, init, step)["found"]


def tag_is(*tags: str):
    return lambda e: e["tag"].isin(*tags)


def tag_class(tag: str, cls: str):
    return lambda e: (e["tag"] == tag) & has_class(e["attrs"], cls)


# --- links -------------------------------------------------------------------

def anchors(parsed: DataFrame) -> DataFrame:
    """Anchors with an href: ``(snap_id, url, pos, href, anchor_text)``.

    ``pos`` is the anchor's 0-based order among the page's anchors with href.
    """
    keep = lambda e: (e["tag"] == "a") & F.map_contains_key(e["attrs"], "href")
    arr = F.filter("elements", keep)
    rows = parsed.select(
        "snap_id", "url",
        F.posexplode(F.transform(arr, lambda e: F.struct(
            _attr(e, "href").alias("href"), element_text(F.col("text"), e).alias("anchor_text")
        ))).alias("pos", "a"),
    )
    return rows.select(
        "snap_id", "url", F.col("pos").cast("int").alias("pos"), "a.href", "a.anchor_text"
    )


def with_targets(links: DataFrame, base: str = "url", href: str = "href", out: str = "target") -> DataFrame:
    """Add the href resolved against the base URL (RFC 3986, fragment kept)."""
    return links.withColumn(out, resolve_udf()(F.col(base), F.col(href)))


def page_links(parsed: DataFrame) -> DataFrame:
    """Every anchor with its raw and resolved target, in document order."""
    return with_targets(anchors(parsed)).select(
        "snap_id", "url", "pos", "href", "target", "anchor_text"
    )


def pdf_links(links: DataFrame) -> DataFrame:
    """Anchors whose raw href ends exactly in lower-case '.pdf'."""
    return links.filter(F.col("href").endswith(".pdf"))


def subpage_links(links: DataFrame) -> DataFrame:
    """Anchors whose raw href has no '.' and no line break (empty, '#x', '?x' kept)."""
    unwanted = [F.col("href").contains(c) for c in (".", "\n", "\r")]
    return links.filter(~(unwanted[0] | unwanted[1] | unwanted[2]))


def resolve_pairs(links: DataFrame) -> DataFrame:
    """Distinct ``(base, href)`` pairs with their resolved target."""
    pairs = links.select(F.col("url").alias("base"), "href").distinct()
    return with_targets(pairs, base="base")


# --- images and videos ------------------------------------------------------------

def pick_srcset(value: Column, pick: str = "widest") -> Column:
    """One URL from a responsive-image candidate list; the width is always dropped.

    Candidates are split on ',', trimmed and split on white space into URL and
    optional descriptor.  ``widest`` takes the greatest integer 'w' width,
    ties and missing widths by first position; ``first`` the first candidate.
    """
    cands = F.filter(
        F.transform(F.split(value, ","), lambda c: F.split(ustrip(c), f"{WHITE_SPACE}+")),
        lambda p: F.length(F.try_element_at(p, F.lit(1))) > 0,
    )
    if pick == "first":
        return F.try_element_at(F.try_element_at(cands, F.lit(1)), F.lit(1))
    if pick != "widest":
        raise ValueError(f"pick must be 'widest' or 'first', not {pick!r}")
    ranked = F.transform(
        cands,
        lambda p, i: F.struct(
            F.coalesce(
                (F.regexp_extract(F.coalesce(F.get(p, 1), F.lit("")), r"^([0-9]+)w$", 1)).try_cast("int"),
                F.lit(-1),
            ).alias("w"),
            (-i).alias("ni"),
            F.try_element_at(p, F.lit(1)).alias("u"),
        ),
    )
    return F.array_max(ranked)["u"]


def _image_choice(elements: Column, pick: str) -> Column:
    """Per img / picture-source element, the chosen raw reference (or null)."""
    def choose(e):
        a = e["attrs"]
        img = F.coalesce(
            _nonempty(a["data-src"]), _nonempty(a["src"]),
            pick_srcset(_nonempty(a["data-srcset"]), pick),
        )
        in_picture = nearest_ancestor(elements, e, tag_is("picture")) >= 0
        src = F.when(in_picture, F.coalesce(
            pick_srcset(_nonempty(a["data-srcset"]), pick),
            pick_srcset(_nonempty(a["srcset"]), pick),
            _nonempty(a["src"]),
        ))
        return F.when(e["tag"] == "img", img).when(e["tag"] == "source", src)

    return F.filter(
        F.transform(F.filter(elements, tag_is("img", "source")), choose),
        lambda v: v.isNotNull() & (F.length(v) > 0),
    )


def image_urls(parsed: DataFrame, pick: str = "widest") -> DataFrame:
    """Distinct resolved image URLs per snapshot from img and picture source tags."""
    refs = parsed.select(
        "snap_id", "url", F.explode(F.array_distinct(_image_choice(F.col("elements"), pick))).alias("ref")
    )
    return (
        with_targets(refs, href="ref", out="image_url")
        .filter(F.col("image_url").isNotNull())
        .select("snap_id", "url", "image_url")
        .distinct()
    )


def srcset_values(parsed: DataFrame) -> DataFrame:
    """Every distinct srcset or data-srcset value of img and source elements."""
    vals = F.flatten(F.transform(
        F.filter("elements", tag_is("img", "source")),
        lambda e: F.array(e["attrs"]["srcset"], e["attrs"]["data-srcset"]),
    ))
    return (
        parsed.select(F.explode(vals).alias("srcset"))
        .filter(F.col("srcset").isNotNull())
        .distinct()
    )


def pick_srcset_table(parsed: DataFrame) -> DataFrame:
    """``(srcset, pick, chosen)`` for both picking rules."""
    vals = srcset_values(parsed)
    return vals.select(
        "srcset",
        F.explode(F.array(
            F.struct(F.lit("widest").alias("pick"), pick_srcset(F.col("srcset"), "widest").alias("chosen")),
            F.struct(F.lit("first").alias("pick"), pick_srcset(F.col("srcset"), "first").alias("chosen")),
        )).alias("p"),
    ).select("srcset", "p.pick", "p.chosen")


def video_urls(parsed: DataFrame, *carried: Column) -> DataFrame:
    """Distinct resolved video URLs: video-file anchors and video src attributes.

    ``carried`` are columns of the page to add to each of its rows.

    The suffix test is case-sensitive on the raw href, so '.MP4' and
    'a.mp4?t=3' do not count; source elements inside video are ignored.
    """
    def ref(e):
        href = e["attrs"]["href"]
        is_video_anchor = (e["tag"] == "a") & F.coalesce(
            F.exists(F.array(*[F.lit(s) for s in VIDEO_SUFFIXES]), lambda s: href.endswith(s)),
            F.lit(False),
        )
        return F.when(is_video_anchor, href).when(e["tag"] == "video", e["attrs"]["src"])

    refs = F.filter(F.transform(F.filter("elements", tag_is("a", "video")), ref), lambda v: v.isNotNull())
    rows = parsed.select("snap_id", "url", *carried, F.explode(F.array_distinct(refs)).alias("ref"))
    return (
        with_targets(rows, href="ref", out="video_url")
        .filter(F.col("video_url").isNotNull())
        .drop("ref")
        .distinct()
    )


def image_caption(parsed: DataFrame) -> DataFrame:
    """Alt text of the first img whose alt is present and non-empty, per snapshot."""
    with_alt = F.filter(
        "elements",
        lambda e: (e["tag"] == "img") & (F.length(F.coalesce(e["attrs"]["alt"], F.lit(""))) > 0),
    )
    return parsed.select("snap_id", F.try_element_at(with_alt, F.lit(1))["attrs"]["alt"].alias("caption"))


def page_title() -> Column:
    """Text of a parsed page's first title element, or null."""
    first = F.try_element_at(F.filter("elements", tag_is("title")), F.lit(1))
    return F.when(first.isNotNull(), element_text(F.col("text"), first))


# --- element selection ------------------------------------------------------------

def select_elements(
    parsed: DataFrame,
    tag: str | None = None,
    classes: tuple[str, ...] = (),
    ancestor_tag: str | None = None,
    ancestor_classes: tuple[str, ...] = (),
    contains: str | None = None,
) -> DataFrame:
    """Elements chosen by tag, classes, an ancestor and contained text.

    Returns ``(snap_id, pos, tag, classes, attrs, text)``; ``text`` is the
    element's text as in the page text.
    """
    def own(e):
        cond = F.lit(True)
        if tag is not None:
            cond = cond & (e["tag"] == tag)
        for c in classes:
            cond = cond & has_class(e["attrs"], c)
        return cond

    def anc(e):
        cond = F.lit(True)
        if ancestor_tag is not None:
            cond = cond & (e["tag"] == ancestor_tag)
        for c in ancestor_classes:
            cond = cond & has_class(e["attrs"], c)
        return cond

    def keep(e):
        cond = own(e)
        if ancestor_tag is not None or ancestor_classes:
            cond = cond & (nearest_ancestor(F.col("elements"), e, anc) >= 0)
        if contains is not None:
            cond = cond & (F.instr(element_text(F.col("text"), e), contains) > 0)
        return cond

    chosen = F.transform(F.filter("elements", keep), lambda e: F.struct(
        e["pos"].alias("pos"), e["tag"].alias("tag"),
        F.filter(F.split(F.coalesce(e["attrs"]["class"], F.lit("")), r"\s+"), lambda c: F.length(c) > 0).alias("classes"),
        e["attrs"].alias("attrs"), element_text(F.col("text"), e).alias("text"),
    ))
    return parsed.select("snap_id", F.explode(chosen).alias("e")).select("snap_id", "e.*")


# --- district lists -------------------------------------------------------------

def entry_anchors(parsed: DataFrame, entry_class: str = "entry",
                  heading_tag: str = "h3", heading_class: str = "mw-headline") -> DataFrame:
    """Entry anchors: the first a inside each span of ``entry_class``.

    Columns ``(snap_id, apos, name, kind, list_pos)``: ``kind`` is 'heading'
    inside a heading element, 'member' inside a list item (``list_pos`` its
    list element), else null.
    """
    els = F.col("elements")
    is_entry = tag_class("span", entry_class)

    def describe(e):
        span = nearest_ancestor(els, e, is_entry)
        li = nearest_ancestor(els, e, tag_is("li"))
        heading = nearest_ancestor(els, e, tag_class(heading_tag, heading_class))
        lst = F.when(li >= 0, nearest_ancestor(els, element_at_pos(els, li), tag_is("ul", "ol")))
        lst = F.when(lst >= 0, lst).otherwise(F.when(li >= 0, element_at_pos(els, li)["parent"]))
        return F.struct(
            e["pos"].alias("apos"), span.alias("span"),
            element_text(F.col("text"), e).alias("name"),
            F.when(heading >= 0, F.lit("heading")).when(li >= 0, F.lit("member")).alias("kind"),
            lst.alias("list_pos"),
        )

    anchors_in_entries = F.filter(
        F.transform(F.filter(els, tag_is("a")), describe), lambda d: d["span"] >= 0
    )
    rows = parsed.select("snap_id", F.explode(anchors_in_entries).alias("d")).select("snap_id", "d.*")
    first_in_span = Window.partitionBy("snap_id", "span").orderBy("apos")
    return (
        rows.withColumn("_r", F.row_number().over(first_in_span))
        .filter("_r = 1")
        .drop("_r", "span")
    )


def heading_lists(parsed: DataFrame) -> DataFrame:
    """Each list member with the nearest entry anchor before its list element.

    Per page, list elements become probe rows ordered among the entry
    anchors; ``last(..., ignorenulls)`` over the preceding rows gives each
    list its district, which the members then take.
    """
    # Written once: members, lists and headings all come from it.
    entries = materialize(entry_anchors(parsed), "entry-anchors")
    members = entries.filter(F.col("kind") == "member")
    probes = members.select("snap_id", F.col("list_pos").alias("opos")).distinct().select(
        "snap_id", "opos", F.lit(None).cast("string").alias("mark"), F.lit(0).alias("probe")
    )
    marks = entries.select(
        "snap_id", F.col("apos").alias("opos"), F.col("name").alias("mark"), F.lit(1).alias("probe")
    )
    before = (
        Window.partitionBy("snap_id").orderBy("opos", "probe")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    districts = (
        probes.unionByName(marks)
        .withColumn("district", F.last("mark", ignorenulls=True).over(before))
        .filter(F.col("probe") == 0)
        .select("snap_id", F.col("opos").alias("list_pos"), "district")
    )
    order = Window.partitionBy("snap_id").orderBy("apos")
    return (
        members.join(districts, ["snap_id", "list_pos"], "left")
        .select(
            "snap_id",
            (F.row_number().over(order) - 1).cast("int").alias("pos"),
            "name", "district",
        )
    )


# --- listings -----------------------------------------------------------------------

def listing_pages(parsed: DataFrame, item_class: str = "item") -> DataFrame:
    """Per page: ``(snap_id, url, items, next_href, is_listing)``.

    ``items`` are the texts of anchors inside list items of ``item_class``
    in document order; ``next_href`` the raw href of the first a whose rel
    lists 'next'.
    """
    els = F.col("elements")
    item_anchor = lambda e: (e["tag"] == "a") & (nearest_ancestor(els, e, tag_class("li", item_class)) >= 0)
    next_link = F.try_element_at(F.filter(els, lambda e: (e["tag"] == "a") & F.array_contains(
        F.split(F.coalesce(e["attrs"]["rel"], F.lit("")), r"\s+"), "next"
    ) & F.map_contains_key(e["attrs"], "href")), F.lit(1))
    return parsed.select(
        "snap_id", "url",
        F.transform(F.filter(els, item_anchor), lambda e: element_text(F.col("text"), e)).alias("items"),
        next_link["attrs"]["href"].alias("next_href"),
        F.exists(els, tag_class("li", item_class)).alias("is_listing"),
    )
