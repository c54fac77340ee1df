"""Packing lists, sets and maps into delimited text for a wide-column store, and back.

Elements are joined with ``\\u0001``; a map entry is ``key\\u0002value``. Both
delimiters are removed from the elements first, so packing never produces
an ambiguous text. An empty collection packs to '' and unpacks to an empty
collection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_SEP = "\u0001"
PAIR_SEP = "\u0002"


def _clean(c: Column) -> Column:
    return F.translate(c.cast("string"), ITEM_SEP + PAIR_SEP, "")


def pack_list(arr: Column) -> Column:
    """List or set as text; null elements are skipped."""
    return F.array_join(F.transform(F.filter(arr, lambda x: x.isNotNull()), _clean), ITEM_SEP)


def pack_map(m: Column) -> Column:
    """Map as text of ``key\\u0002value`` entries in the map's entry order."""
    entries = F.filter(F.map_entries(m), lambda e: e["key"].isNotNull() & e["value"].isNotNull())
    return F.array_join(F.transform(entries, lambda e: F.concat(_clean(e["key"]), F.lit(PAIR_SEP),
                                                                 _clean(e["value"]))), ITEM_SEP)


def unpack_list(text: Column, element_type: str = "string") -> Column:
    """Text back to a list of ``element_type``; '' gives an empty list."""
    parts = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ITEM_SEP, -1))
    return F.transform(parts, lambda x: x.cast(element_type))


def unpack_set(text: Column, element_type: str = "string") -> Column:
    """Text back to a sorted distinct list (a set)."""
    return F.array_sort(F.array_distinct(unpack_list(text, element_type)))


def unpack_map(text: Column, value_type: str = "string") -> Column:
    """Text back to a map with ``value_type`` values; '' gives an empty map."""
    pairs = unpack_list(text)
    entries = F.transform(pairs, lambda p: F.struct(
        F.substring_index(p, PAIR_SEP, 1).alias("key"),
        F.substring_index(p, PAIR_SEP, -1).cast(value_type).alias("value")))
    return F.map_from_entries(entries)
