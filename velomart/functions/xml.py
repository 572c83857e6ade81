"""Shred the customer survey XML into typed columns.

Each field is read by *local name*, so a default namespace, a prefixed one or
none at all give the same values, and the first of repeated elements wins.
Values are trimmed and blank values become NULL.  A document that is not
well-formed, or whose root is another, gives NULL for every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIXED_TAG = r"<(/?)[A-Za-z_][\w.\-]*:(?=[A-Za-z_])"


_COMMENT = r"(?s)<!--.*?-->"
_OPENED = r"<([A-Za-z_][\w.\-]*:[\w.\-]+)(?:\s[^<>]*)?(?<!/)>"
_CLOSED = r"</([A-Za-z_][\w.\-]*:[\w.\-]+)\s*>"


def _names(doc: Column, tag: str) -> Column:
    return F.array_sort(F.regexp_extract_all(doc, F.lit(tag), F.lit(1)))


def _rooted(root: str) -> str:
    return (
        r"(?s)^\s*(<\?xml[^>]*\?>\s*)?<((?:[A-Za-z_][\w.\-]*:)?" + root + r")[\s/>].*</\2\s*>\s*$"
    )


def survey_fields(doc: Column | str, root: str, fields: list[str]) -> dict[str, Column]:
    """Trimmed text of each child ``field`` of ``root``; NULL if blank or absent.

    The document is parsed once with ``from_xml`` after namespace prefixes
    are removed from its tags, so prefixed, default-namespace and plain
    documents read alike.  Each field is read as an array of all its
    occurrences and the first is kept.  A document that is not well-formed
    (the parser flags it), has another root, or has more than one root gives
    NULL for every field.
    """
    d = F.regexp_replace(F.col(doc) if isinstance(doc, str) else doc, _COMMENT, "")
    plain = F.regexp_replace(d, _PREFIXED_TAG, "<$1")
    schema = ", ".join(f"`{f}` array<string>" for f in fields) + ", `_corrupt_record` string"
    parsed = F.from_xml(plain, schema, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "true"})
    # Without their prefixes, tags that close another one's prefix would pass, as would a second root.
    paired = _names(d, _OPENED) == _names(d, _CLOSED)
    single = F.regexp_count(plain, F.lit(rf"</{root}\s*>")) == 1
    ok = d.isNotNull() & d.rlike(_rooted(root)) & parsed.getField("_corrupt_record").isNull() & paired & single
    out = {}
    for f in fields:
        value = F.trim(F.element_at(parsed.getField(f), 1))
        out[f] = F.when(ok & (F.length(value) > 0), value)
    return out
