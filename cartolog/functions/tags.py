"""Tag-map expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag(tags: Column, key: str) -> Column:
    """Value of the tag with exactly this key; NULL when absent."""
    return F.try_element_at(tags, F.lit(key))


def tag_lower(tags: Column, key: str) -> Column:
    """Lower-cased value of the tag with exactly this key; NULL when absent."""
    return F.lower(tag(tags, key))


def has_key(tags: Column, key: str) -> Column:
    """True when the key is present (whatever its value, NULL included); never NULL."""
    return F.coalesce(F.map_contains_key(tags, F.lit(key)), F.lit(False))


def tags_from_entries(entries: Column, key: str = "_k", value: str = "_v") -> Column:
    """Fold an array of (key, value) structs into a map; a repeated key keeps its later value.

    Entries with a NULL key are dropped and a NULL array gives an empty map.
    """
    keyed = F.filter(entries, lambda e: e[key].isNotNull())
    kept = F.filter(
        keyed,
        lambda e, i: ~F.exists(F.slice(keyed, i + 2, F.size(keyed)), lambda later: later[key].eqNullSafe(e[key])),
    )
    pairs = F.transform(kept, lambda e: F.struct(e[key].alias("k"), e[value].alias("v")))
    return F.coalesce(F.map_from_entries(pairs), F.create_map().cast("map<string,string>"))


def drop_keys(tags: Column, keys: Iterable[str]) -> Column:
    """The map without the given keys (exact, case-sensitive match)."""
    excluded = [F.lit(k) for k in keys]
    return F.map_filter(tags, lambda k, v: ~k.isin(*excluded))
