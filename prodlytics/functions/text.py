"""Text normalisation as column expressions: event names, keyword rules, place names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Canonical app event names.
APP_EVENT_NAMES = ["login", "main_screen", "search", "product_page", "tips_show", "tips_click",
                   "photos_show", "map", "favorites_add", "product_cart", "contacts_show",
                   "contacts_call", "purchase", "tutorial"]

# Exact spellings merged into a canonical name after trimming and lower-casing.
APP_EVENT_SYNONYMS = {
    "show_contacts": "contacts_show",
    "search_1": "search", "search_2": "search", "search_3": "search", "search_4": "search",
    "search_5": "search", "search_6": "search", "search_7": "search",
}

# Keyword rules for event categories, checked in order; each is (all-of groups, label):
# a rule matches when, for every group, the name contains at least one of its words.
EVENT_CATEGORY_RULES = [
    ([["purchase", "cart"]], "buying"),
    ([["contacts"]], "contact"),
    ([["search", "map"]], "finding"),
    ([["tips"], ["click"]], "tips_click"),
    ([["tips", "photos", "favorites"]], "browsing"),
]

# Place-type phrases removed from locality names, in priority order.
PLACE_TYPE_PHRASES = ["городской поселок", "поселок городского типа", "коттеджный поселок",
                      "поселок при железнодорожной станции", "поселок станции", "поселок", "село",
                      "деревня", "садоводческое некоммерческое товарищество", "садовое товарищество"]


def trim_lower(col) -> Column:
    """Trim surrounding white space and lower-case."""
    return F.lower(F.regexp_replace(_c(col), r"^\s+|\s+$", ""))


def canonical_event_name(col, names: Sequence[str] = APP_EVENT_NAMES,
                         synonyms: dict[str, str] | None = None) -> Column:
    """Canonical event name, or NULL when the spelling is not a known event."""
    synonyms = APP_EVENT_SYNONYMS if synonyms is None else synonyms
    base = trim_lower(col)
    mapped = F.coalesce(F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])[base], base) \
        if synonyms else base
    return F.when(mapped.isin(list(names)), mapped)


def keyword_category(col, rules=EVENT_CATEGORY_RULES) -> Column:
    """Label of the first keyword rule the (trimmed, lower-cased) text matches, else NULL."""
    name = trim_lower(col)
    expr = None
    for groups, label in rules:
        cond = None
        for words in groups:
            any_word = None
            for w in words:
                hit = name.contains(w)
                any_word = hit if any_word is None else (any_word | hit)
            cond = any_word if cond is None else (cond & any_word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def clean_place_name(col, phrases: Sequence[str] = PLACE_TYPE_PHRASES) -> Column:
    """Fold ``ё`` to ``е`` and drop the first contained place-type phrase with its trailing space."""
    name = F.replace(_c(col), F.lit("ё"), F.lit("е"))
    expr = None
    for p in phrases:
        cond = name.contains(p)
        val = F.replace(name, F.lit(p + " "), F.lit(""))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(name)


def encode_labels(col, mapping: dict[str, int]) -> Column:
    """Fixed integer code of a label; labels outside the mapping give NULL."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, _c(col))


def format_percent(col, digits: int = 1) -> Column:
    """A ratio as a percentage string, such as ``12.5%``."""
    return F.format_string(f"%.{digits}f%%", _c(col).cast("double") * 100.0)
