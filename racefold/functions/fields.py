"""Column expressions for event fields: dates, keys, distances, places, images, prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from racefold.functions.text import (
    fold_ascii, name_key, name_tokens, slugify, sql_fold, sql_name_key,
)
from racefold.session import LOCAL_OFFSET

# The 27 Brazilian federative units.
BR_UFS = ("AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG",
          "PA", "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO")

# Official kilometres of the two named road races.
HALF_MARATHON_KM = 21.0975
MARATHON_KM = 42.195
# Words that name them inside a distance label; the half is tested first.
HALF_MARATHON_WORDS = ("meia maratona", "meia", "half")
MARATHON_WORDS = ("maratona", "marathon")
# A number followed by k or km at a word boundary ("10k", "10 km", "10,5km").
KM_PATTERN = r"(\d+(?:[.,]\d+)?)\s*km?\b"
# Plausible race distances, in km.
MIN_KM, MAX_KM = 0.4, 120.0

# Image extensions accepted as usable pictures.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp", "gif")
IMAGE_URL_PATTERN = r"(?s)^https?://[^?#]*\.(?i:" + "|".join(IMAGE_EXTENSIONS) + r")([?#].*)?$"

# Marker written in keys for an event without a date.
NO_DATE = "sem-data"

# Rank of each registration status when rows disagree (higher wins).
STATUS_RANK = (("open", 4), ("coming_soon", 3), ("sold_out", 2), ("closed", 1), ("unknown", 0))
STATUSES = tuple(s for s, _ in STATUS_RANK)


# -- dates -------------------------------------------------------------------

def local_date(ts: Column) -> Column:
    """Calendar date of an instant at the listings' offset (UTC-3)."""
    return F.to_date(F.from_utc_timestamp(ts, LOCAL_OFFSET))


def local_ymd(ts: Column) -> Column:
    return F.coalesce(F.date_format(local_date(ts), "yyyy-MM-dd"), F.lit(NO_DATE))


def sql_local_date(ts: str) -> str:
    return f"CAST(({ts} - INTERVAL 3 HOUR) AS DATE)"


# -- keys --------------------------------------------------------------------

def canonical_basis(name: Column, start_at: Column, city: Column, state: Column,
                    country: Column) -> Column:
    """Text hashed into the canonical key: name key, local date, city, state, foreign country."""
    basis = F.concat(
        name_key(name), F.lit("|"), local_ymd(start_at), F.lit("|"),
        F.lower(F.coalesce(city, F.lit(""))), F.lit("|"), F.coalesce(state, F.lit("")),
    )
    foreign = country.isNotNull() & (country != "") & (country != "BR")
    return F.when(foreign, F.concat(basis, F.lit("|"), country)).otherwise(basis)


def canonical_key(name, start_at, city, state, country) -> Column:
    return F.sha1(canonical_basis(name, start_at, city, state, country).cast("binary"))


def canonical_slug(name: Column, key: Column) -> Column:
    return slugify(F.concat(name, F.lit("-"), F.substring(key, 1, 8)))


def sql_canonical_key(name: str, start_at: str, city: str, state: str, country: str) -> str:
    ymd = f"coalesce(strftime({sql_local_date(start_at)}, '%Y-%m-%d'), '{NO_DATE}')"
    basis = (f"{sql_name_key(name)} || '|' || {ymd} || '|' || lower(coalesce({city}, '')) "
             f"|| '|' || coalesce({state}, '')")
    return (f"sha1(CASE WHEN {country} IS NOT NULL AND {country} <> '' AND {country} <> 'BR' "
            f"THEN {basis} || '|' || {country} ELSE {basis} END)")


def blocking_key(name: Column, start_at: Column) -> Column:
    ym = F.coalesce(F.date_format(local_date(start_at), "yyyy-MM"), F.lit(NO_DATE))
    return F.concat(name_key(name), F.lit("|"), ym)


ORDINAL_TOKEN = r"^[0-9]{1,3}[ao]?$"
YEAR_TOKEN = r"^20[0-9]{2}$"
ROMAN_TOKEN = r"^m{0,3}(cm|cd|d?c{0,3})(xc|xl|l?x{0,3})(ix|iv|v?i{0,3})$"
# Standalone years in a raw name.
YEAR_IN_NAME = r"(?U)\b(20[0-9]{2})\b"
# Name tokens that mark a sub-event or a different public.
SUB_EVENT_MARKERS = ("kids", "infantil", "caminhada", "walk", "virtual", "circuitinho",
                     "corridinha", "maratoninha")


def match_name_tokens(name: Column, drop_tokens: Column) -> Column:
    """Sorted name tokens minus edition markers (ordinals, years, Roman numerals) and drop tokens.

    When nothing is left, all tokens are kept.
    """
    toks = F.array_sort(name_tokens(name))
    kept = F.filter(toks, lambda t: ~(
        F.coalesce(F.array_contains(drop_tokens, t), F.lit(False))
        | t.rlike(ORDINAL_TOKEN) | t.rlike(YEAR_TOKEN) | t.rlike(ROMAN_TOKEN)))
    return F.when(F.size(kept) > 0, kept).otherwise(toks)


def match_name(name: Column, city: Column) -> Column:
    drop = F.when(city.isNotNull(), name_tokens(city)).otherwise(F.array().cast("array<string>"))
    return F.array_join(match_name_tokens(name, drop), " ")


def name_years(name: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.coalesce(name, F.lit("")), F.lit(YEAR_IN_NAME), 1))


def name_markers(name: Column) -> Column:
    markers = F.array(*[F.lit(m) for m in SUB_EVENT_MARKERS])
    toks = F.coalesce(name_tokens(name), F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.filter(toks, lambda t: F.array_contains(markers, t))))


def guard_of(years_a: Column, markers_a: Column, years_b: Column, markers_b: Column) -> Column:
    """'year' when both names carry years and share none; 'marker' when sub-event markers differ."""
    years_clash = (F.size(years_a) > 0) & (F.size(years_b) > 0) & ~F.arrays_overlap(years_a, years_b)
    return F.when(years_clash, F.lit("year")).when(markers_a != markers_b, F.lit("marker"))


def name_guard(name_a: Column, name_b: Column) -> Column:
    """The guard of two names, from the years and sub-event markers in them."""
    return guard_of(name_years(name_a), name_markers(name_a), name_years(name_b), name_markers(name_b))


# -- distances ---------------------------------------------------------------

def label_km(label: Column) -> Column:
    """Kilometres of a free distance label: named races first, then a number before k/km."""
    t = F.lower(F.trim(label))
    half = None
    for w in HALF_MARATHON_WORDS:
        cond = t.contains(w)
        half = cond if half is None else (half | cond)
    full = None
    for w in MARATHON_WORDS:
        cond = t.contains(w)
        full = cond if full is None else (full | cond)
    num = F.regexp_extract(t, KM_PATTERN, 1)
    parsed = F.when(num != "", F.replace(num, F.lit(","), F.lit(".")).try_cast("double"))
    return (F.when(half, F.lit(HALF_MARATHON_KM))
            .when(full, F.lit(MARATHON_KM))
            .otherwise(parsed))


def sql_label_km(label: str) -> str:
    t = f"lower(trim({label}))"
    half = " OR ".join(f"contains({t}, '{w}')" for w in HALF_MARATHON_WORDS)
    full = " OR ".join(f"contains({t}, '{w}')" for w in MARATHON_WORDS)
    num = f"regexp_extract({t}, '{KM_PATTERN}', 1)"
    return (f"CASE WHEN {half} THEN {HALF_MARATHON_KM} WHEN {full} THEN {MARATHON_KM} "
            f"WHEN {num} <> '' THEN TRY_CAST(replace({num}, ',', '.') AS DOUBLE) END")


# -- places and images -------------------------------------------------------

def is_br_uf(c: Column) -> Column:
    """True for one of the 27 UF codes, trimmed and case-free; false for null."""
    return F.coalesce(F.upper(F.trim(c)).isin(*BR_UFS), F.lit(False))


def normalise_state(state: Column) -> Column:
    return F.substring(F.upper(state), 1, 2)


def normalise_country(country: Column) -> Column:
    return F.when(country.isNull() | (country == ""), F.lit("BR")).otherwise(
        F.substring(F.upper(country), 1, 2))


def clean_image_url(url: Column) -> Column:
    """http(s) URL with a known image extension, '//' made https; else null."""
    u = F.trim(url)
    u = F.when(u.startswith("//"), F.concat(F.lit("https:"), u)).otherwise(u)
    return F.when(u.rlike(IMAGE_URL_PATTERN), u)


def sql_clean_image_url(url: str) -> str:
    u = f"(CASE WHEN starts_with(trim({url}), '//') THEN 'https:' || trim({url}) ELSE trim({url}) END)"
    return f"CASE WHEN regexp_matches({u}, '{IMAGE_URL_PATTERN}') THEN {u} END"


def status_rank(status: Column) -> Column:
    expr = None
    for s, r in STATUS_RANK:
        expr = (F.when(status == s, F.lit(r)) if expr is None else expr.when(status == s, F.lit(r)))
    return expr.otherwise(F.lit(0))


def positive_price(*candidates: Column) -> Column:
    """First candidate that is a number greater than zero, rounded half up to cents."""
    picks = [F.when(c > 0, c) for c in candidates]
    return F.round(F.coalesce(*picks).cast("double"), 2).cast("decimal(10,2)")


__all__ = [
    "BR_UFS", "fold_ascii", "name_key", "canonical_key", "canonical_slug", "blocking_key",
    "match_name", "label_km", "is_br_uf", "clean_image_url", "local_date", "sql_fold",
]
