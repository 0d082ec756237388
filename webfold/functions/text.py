"""Text cleaning and number parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once per row
    however often ``body`` refers to it (Catalyst does not share work between
    the branches of a conditional, so a regex result used in several branches
    would otherwise be recomputed for each)."""
    return F.get(F.transform(F.array(value), body), 0)


# Named character references decoded by ``decode_entities`` (apart from &amp;,
# which is always decoded last so that '&amp;lt;' gives '&lt;').
BASIC_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " ")]
EXTRA_ENTITIES = [("&copy;", "©"), ("&middot;", "·")]

_NUMERIC_REF = r"&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"


def _code_point_char(ref: Column) -> Column:
    """The character for one numeric reference such as '&#233;' or '&#xE9;'."""
    body = F.regexp_extract(ref, _NUMERIC_REF, 1)
    is_hex = body.startswith("x") | body.startswith("X")
    cp = F.when(is_hex, F.conv(F.substring(body, 2, 8), 16, 10)).otherwise(body).try_cast("bigint")
    valid = (cp >= 1) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    return F.when(valid, char).otherwise(ref)


def decode_entities(col, full: bool = True) -> Column:
    """Decode HTML character references.

    ``full=False`` decodes only &lt; &gt; &quot; &#39; &nbsp; and &amp;;
    ``full=True`` adds &copy;, &middot; and numeric references (decimal and hex).
    Unknown references are left as they are.  &amp; is decoded last.
    """
    out = _c(col)
    for ent, ch in BASIC_ENTITIES + (EXTRA_ENTITIES if full else []):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    if full:
        def numeric(s):
            refs = F.array_distinct(F.regexp_extract_all(s, F.lit(_NUMERIC_REF), 0))
            decoded = F.aggregate(refs, s, lambda acc, r: F.replace(acc, r, _code_point_char(r)))
            return F.when(s.contains("&#"), decoded).otherwise(s)
        out = let(out, numeric)
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def strip_tags(col) -> Column:
    """Remove every markup tag, keeping the text between them."""
    return F.regexp_replace(_c(col), r"<[^>]*>", "")


def visible_text(col, full_entities: bool = False) -> Column:
    """Visible text of an HTML fragment.

    Script and style elements are dropped with their content, comments are
    dropped, every remaining tag is removed, entities are decoded and the
    pieces are joined without a separator.  No trimming.
    """
    s = F.regexp_replace(_c(col), r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    s = F.regexp_replace(s, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    s = F.regexp_replace(s, r"(?s)<!--.*?-->", "")
    return decode_entities(strip_tags(s), full=full_entities)


def inner_text(col) -> Column:
    """Text of a fragment with tags removed and all entities decoded (no trimming)."""
    return decode_entities(strip_tags(col), full=True)


# White space removed by ``strip_ws``: the characters Python's str.strip() removes
# (tab, line feed, vertical tab, form feed, carriage return, the four separator
# controls U+001C-U+001F, space, U+0085, no-break space, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000).
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(col) -> Column:
    """Remove leading and trailing white space (tabs, newlines, no-break spaces
    and the other Unicode spaces as well as plain spaces).  Built-in ``trim``
    with an explicit character set: no regular expression per row."""
    return F.trim(_c(col), F.lit(WHITESPACE_CHARS))


def squash_spaces(col) -> Column:
    """Remove every space (U+0020) and newline (U+000A); tabs and other white space stay."""
    return F.translate(_c(col), " \n", "")


def remove_all_whitespace(col) -> Column:
    return F.regexp_replace(_c(col), r"\s+", "")


def comma_int(col) -> Column:
    """'1,234' -> 1234; NULL when the rest is not an integer."""
    return F.replace(strip_ws(_c(col)), F.lit(","), F.lit("")).try_cast("bigint")


def count_text(col) -> Column:
    """Displayed count to integer: '1,234', '12K', '1.2K' (=1200, rounded down), '3M'.

    White space is trimmed and commas removed; a final K multiplies by 1000 and
    M by 1,000,000 (decimals allowed with a suffix); a plain integer passes
    through; anything else is NULL.
    """
    def parse(s):
        m = F.regexp_extract(s, r"^([0-9]+(?:\.[0-9]+)?)([KM])$", 1)
        unit = F.regexp_extract(s, r"^([0-9]+(?:\.[0-9]+)?)([KM])$", 2)
        mult = F.when(unit == "K", F.lit(1000)).when(unit == "M", F.lit(1000000))
        scaled = F.floor(m.try_cast("decimal(38,6)") * mult).try_cast("bigint")
        plain = F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
        return F.when(unit != "", scaled).otherwise(plain)
    return let(F.replace(strip_ws(_c(col)), F.lit(","), F.lit("")), parse)


def first_integer(col) -> Column:
    """First run of ASCII digits in the first line of a text, 0 when there is none."""
    first_line = F.substring_index(_c(col), "\n", 1)
    digits = F.regexp_extract(first_line, r"([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("bigint")), F.lit(0).cast("bigint"))


def stock_quantity(col) -> Column:
    """'Unlimited' anywhere in the text -> -1, else the trimmed text as an integer (NULL if not one)."""
    c = _c(col)
    return F.when(c.contains("Unlimited"), F.lit(-1).cast("bigint")).otherwise(strip_ws(c).try_cast("bigint"))


def paren_count(col) -> Column:
    """'(123)' -> 123 after removing parentheses and white space."""
    return F.regexp_replace(_c(col), r"[()\s]", "").try_cast("bigint")


def iso_wallclock(col) -> Column:
    """ISO datetime with a 5-character offset ('2026-03-01T10:00:00+0800') to a
    zone-less timestamp holding the wall clock (10:00); the offset is not applied.
    Values that do not match give NULL."""
    def parse(s):
        body = F.substring(s, F.lit(1), F.length(s) - 5)
        ok = body.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
        return F.when(ok, F.try_to_timestamp(body, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    return let(_c(col), parse).cast("timestamp_ntz")


def price_parts(col) -> tuple[Column, Column]:
    """Split price text such as 'USD12.34' or '0.00123BTC' into (amount, currency).

    The currency is the run of ASCII letters at the start or the end,
    upper-cased; the amount is the remaining decimal number.  Both are NULL
    when either part is missing.
    """
    s = _c(col)
    lead = r"^([A-Za-z]+)([0-9]+(?:\.[0-9]+)?)$"
    trail = r"^([0-9]+(?:\.[0-9]+)?)([A-Za-z]+)$"
    currency = (F.when(s.rlike(lead), F.upper(F.regexp_extract(s, lead, 1)))
                .when(s.rlike(trail), F.upper(F.regexp_extract(s, trail, 2))))
    number = (F.when(s.rlike(lead), F.regexp_extract(s, lead, 2))
              .when(s.rlike(trail), F.regexp_extract(s, trail, 1)))
    return number.try_cast("decimal(18,8)"), currency


def after_last(col, sep: str) -> Column:
    """The text after the last ``sep``; the whole text when ``sep`` does not occur."""
    return F.substring_index(_c(col), sep, -1)
