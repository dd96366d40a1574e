"""Find personal data and credentials by format, and by contexts learnt from them.

Emails, IP addresses, payment cards and phone numbers are found by format.
Other identifiers have no fixed format, but stand in typical places, such as
after ``api_key = "``.  Long mixed strings and found entities are the seeds: the
contexts that mostly hold seeds are trusted, and what stands in trusted contexts
lends trust to further ones, round by round.  Whatever then stands in a trusted
context counts as an identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.session import materialize, small_batches

KINDS = ("email", "ip", "card", "phone", "identifier")
# Rounds of scoring, the score that makes a context trusted, and the distinct values it must have held.
ROUNDS, TRUSTED, VALUES = 3, 0.5, 5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_BEFORE_AT = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_VALUE = re.compile(r"[=:][ \t]{0,2}[\"']?(?P<value>[A-Za-z0-9+/_.~-]{8,})")
_NAME = re.compile(r"[^\W\d]{2,24}[ \t]{0,2}$")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for found in _DOMAIN.finditer(text):
        at = start = found.start()
        while start > last:  # back over the name, in stretches
            stretch = text[max(last, start - 64) : start]
            stops = [m.end() for m in _BEFORE_AT.finditer(stretch)]
            start -= len(stretch) - (stops[-1] if stops else 0)
            if stops:
                break
        if start < at:
            last = found.end()
            yield "email", start, last


def _is_card(digits: str) -> bool:
    total = sum(int(c) for c in digits[-1::-2]) + sum(_DOUBLED[int(c)] for c in digits[-2::-2])
    return total % 10 == 0


def formatted(text: str) -> list[Span]:
    """Entities of fixed format as ``(kind, start, end)``, by kind and then place."""
    spans = list(_emails(text)) if "@" in text else []
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = found[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _is_card(digits):
                spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in found[0]) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def in_context(text: str) -> Iterator[tuple[str, int, int]]:
    """Values with a digit that follow a name and ``=`` or ``:``, as ``(context, start, end)``."""
    for found in _VALUE.finditer(text):
        value = found["value"]
        name = _NAME.search(text, max(0, found.start() - 32), found.start())
        if name and any(c.isdigit() for c in value):
            yield name[0].strip().lower() + text[found.start()], *found.span("value")


def _is_seed(value: str, start: int, end: int, entities: list[Span]) -> bool:
    mixed = len(value) >= 24 and any(c.isalpha() for c in value)
    return mixed or any(a < end and start < b for _, a, b in entities)


def trusted_contexts(docs: DataFrame) -> list[str]:
    """Contexts that hold identifiers, learnt from all rows of ``docs(text)``.

    The graph links each context with the distinct values seen in it.  A seed
    value has trust 1; a context's trust is the mean of its values', and another
    value's trust is that of its best context.
    """

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py()
                values = list(in_context(text)) if text else []
                entities = formatted(text) if values else []
                rows += [(c, text[a:b], float(_is_seed(text[a:b], a, b, entities))) for c, a, b in values]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], ["context", "value", "seed"]
            )

    small_batches(docs.sparkSession)
    found = docs.select("text").mapInArrow(seen, "context string, value string, seed double")
    links = found.groupBy("context", "value").agg(F.max("seed").alias("seed"))
    links = materialize(links, "identifier-contexts")
    values = links.select("context", "value", F.col("seed").alias("trust"))
    for _ in range(ROUNDS):
        contexts = values.groupBy("context").agg(F.avg("trust").alias("context_trust"), F.count(F.lit(1)).alias("values"))
        best = links.join(contexts, "context").groupBy("value").agg(F.max("seed").alias("seed"), F.max("context_trust").alias("best"))
        best = best.select("value", F.greatest("seed", "best").alias("trust"))
        values = links.select("context", "value").join(best, "value")
    good = contexts.filter((F.col("context_trust") >= TRUSTED) & (F.col("values") >= VALUES))
    return sorted(row.context for row in good.select("context").collect())


def personal_spans(text: str, contexts: frozenset[str]) -> list[Span]:
    """Formatted entities, then identifiers in trusted contexts that overlap none of them."""
    entities = formatted(text)
    if contexts:
        for context, start, end in in_context(text):
            if context in contexts and not any(a < end and start < b for _, a, b in entities):
                entities.append(("identifier", start, end))
    return entities


def spans(text: Column, contexts: list[str]) -> Column:
    """``array<struct<kind, start, end>>`` of a text, in code points, end exclusive; a null text has none."""
    trusted = frozenset(contexts)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = ([{"kind": k, "start": a, "end": b} for k, a, b in personal_spans(t.as_py() or "", trusted)] for t in texts)
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def masked(text: Column, contexts: list[str]) -> Column:
    """The text with every entity replaced by its kind in angle brackets; a null text stays null."""
    trusted = frozenset(contexts)

    def mask(text: str) -> str:
        out, at = [], 0
        for kind, start, end in sorted(personal_spans(text, trusted), key=lambda s: (s[1], -s[2])):
            if start >= at:
                out += text[at:start], f"<{kind}>"
            at = max(at, end)
        return "".join(out) + text[at:] if out else text

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array((None if t is None else mask(t) for t in (x.as_py() for x in texts)), pa.string())

    return replace(text)
