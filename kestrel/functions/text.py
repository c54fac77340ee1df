"""Column-level text helpers: tokens, titles, entities, e-mail providers.

All of them are built from Spark's own expressions so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"

# The five predefined XML entities, decoded before the ampersand itself so
# that text such as "&amp;lt;" decodes once, to "&lt;".
XML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of maximal runs of non-whitespace characters; no empty tokens."""
    return F.regexp_extract_all(_col(text), F.lit("[^ \\t\\n\\r\\f\\x0B]+"), 0)


def split_tokens(text: Column | str, mode: str = "whitespace") -> Column:
    """Tokens of ``text`` by one of the splitting rules jobs use.

    ``whitespace`` gives runs of non-whitespace, ``space`` splits on every
    single space, ``tab`` on every tab and ``regex`` on ``\\s+``. The last three
    keep empty tokens, exactly as a plain split would.
    """
    c = _col(text)
    if mode == "whitespace":
        return whitespace_tokens(c)
    if mode == "space":
        return F.split(c, " ")
    if mode == "tab":
        return F.split(c, "\t")
    if mode == "regex":
        return F.split(c, "\\s+")
    raise ValueError(f"unknown token mode {mode!r}")


def decode_xml_entities(text: Column | str) -> Column:
    """Replace the five named XML entities by their characters."""
    c = _col(text)
    for entity, char in XML_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def normalize_title(encoded: Column | str) -> Column:
    """URL-decode a programme title as UTF-8 and cut it before the first '('.

    Episodes such as ``Show(12)`` then share the title ``Show``. Text that is
    not valid URL encoding decodes to null.
    """
    decoded = F.try_url_decode(_col(encoded))
    return F.substring_index(decoded, "(", 1)


def email_provider(address: Column | str) -> Column:
    """Text between the first '@' and the first '.', or null.

    Null when there is no '@', no '.', or the first '.' comes before the '@'.
    """
    c = _col(address)
    at = F.instr(c, "@")
    dot = F.instr(c, ".")
    return F.when((at > 0) & (dot > at), c.substr(at + 1, dot - at - 1))
