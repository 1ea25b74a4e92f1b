"""Array plucking and the "valid until" to "valid from" history conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from menagerie.functions.urls import last_integer


def pluck_present(elements: Column, field) -> Column:
    """``field(element)`` for every element that has it, in order; NULL input stays NULL.

    Elements lacking the field, or holding it as null, are skipped, so later
    values shift left. ``field`` maps an element column to the nested value.
    """
    return F.filter(F.transform(elements, field), lambda x: x.isNotNull())


def _type_names(slots: Column) -> Column:
    return pluck_present(slots, lambda t: t["type"]["name"])


def valid_from_entries(past_types: Column, current_types: Column) -> Column:
    """Array of ``struct(valid_from, types)`` from "types until generation g" entries.

    For past entries ``(g1, t1) .. (gn, tn)`` and current types ``c`` the
    result is ``{0: t1, g1+1: t2, .., gn+1: c}``; with no past entries it is
    ``{0: c}``. Entries keep input order; when a key repeats, the last value
    wins. A key that cannot be read (no integer in the URL) is dropped.
    """
    past = F.coalesce(past_types, F.array())
    keys = F.concat(
        F.array(F.lit(0)),
        F.transform(past, lambda p: last_integer(p["generation"]["url"]) + F.lit(1)),
    )
    values = F.concat(
        F.transform(past, lambda p: F.coalesce(_type_names(p["types"]), F.array().cast("array<string>"))),
        F.array(F.coalesce(current_types, F.array().cast("array<string>"))),
    )
    entries = F.arrays_zip(keys.alias("valid_from"), values.alias("types"))
    total = F.size(entries)

    def later(e: Column, i: Column) -> Column:
        # array_contains is NULL, not false, where an unreadable key follows.
        rest = F.slice(keys, i + 2, F.greatest(total - i - 1, F.lit(0)))
        return F.coalesce(F.array_contains(rest, e["valid_from"]), F.lit(False))

    return F.filter(entries, lambda e, i: e["valid_from"].isNotNull() & ~later(e, i))
