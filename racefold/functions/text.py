"""Text column expressions: ASCII folding, name keys, slugs, search text, HTML.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Each comes with a DuckDB twin (``sql_*``) that states the same
rule in SQL; the twins are used as independent checks of the Spark jobs.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with diacritics (Latin-1 and Latin Extended-A) and the ASCII
# letter each one folds to, position by position.
FOLD_FROM = (
    "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝàáâãäåçèéêëìíîïðñòóôõöøùúûüýÿªº"
    "ĀāĂăĄąĆćĈĉĊċČčĎďĐđĒēĔĕĖėĘęĚěĜĝĞğĠġĢģĤĥĦħĨĩĪīĬĭĮįİıĴĵĶķĹĺĻļĽľĿŀŁł"
    "ŃńŅņŇňŌōŎŏŐőŔŕŖŗŘřŚśŜŝŞşŠšŢţŤťŦŧŨũŪūŬŭŮůŰűŲųŴŵŶŷŸŹźŻżŽž"
)
FOLD_TO = (
    "AAAAAACEEEEIIIIDNOOOOOOUUUUYaaaaaaceeeeiiiidnoooooouuuuyyao"
    "AaAaAaCcCcCcCcDdDdEeEeEeEeEeGgGgGgGgHhHhIiIiIiIiIiJjKkLlLlLlLlLl"
    "NnNnNnOoOoOoRrRrRrSsSsSsSsTtTtTtUuUuUuUuUuUuWwYyYZzZzZz"
)
# Letters that fold to two ASCII letters.
FOLD_PAIRS = (("Æ", "AE"), ("æ", "ae"), ("Œ", "OE"), ("œ", "oe"), ("ß", "ss"),
              ("Þ", "Th"), ("þ", "th"))
assert len(FOLD_FROM) == len(FOLD_TO)
# Accents written as marks of their own are removed.
COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))

# Generic words left out of name keys (whole tokens only).
NAME_STOP_WORDS = ("corrida", "run", "running", "de", "da", "do", "e", "a", "o", "the")

# Named HTML entities that are decoded, with their characters.
LISTING_ENTITIES = tuple((f"&{name};", html5[name + ";"]) for name in """
    nbsp lt gt quot apos ndash mdash hellip laquo raquo ordf ordm deg aacute agrave acirc atilde eacute ecirc iacute
    oacute ocirc otilde uacute uuml ccedil ntilde Aacute Agrave Acirc Atilde Eacute Ecirc Iacute Oacute Ocirc Otilde
    Uacute Uuml Ccedil Ntilde rsquo lsquo rdquo ldquo copy reg euro middot bull auml""".split())


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def fold_ascii(c: Column) -> Column:
    """Replace accented Latin letters by plain ASCII letters; other characters stay."""
    out = F.translate(c, FOLD_FROM + COMBINING_MARKS, FOLD_TO)
    for src, dst in FOLD_PAIRS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def name_tokens(c: Column) -> Column:
    """Tokens of a name: folded, lower-case runs of [a-z0-9], generic words removed.

    Keeps the order of the name and keeps repeats.
    """
    toks = F.regexp_extract_all(F.lower(fold_ascii(c)), F.lit("[a-z0-9]+"), 0)
    stop = _lit_array(NAME_STOP_WORDS)
    return F.filter(toks, lambda t: ~F.array_contains(stop, t))


def name_key(c: Column) -> Column:
    """Order-free comparison key: sorted name tokens joined by one blank."""
    return F.array_join(F.array_sort(name_tokens(c)), " ")


def slugify(c: Column) -> Column:
    """ASCII lower-case slug: runs of characters other than [a-z0-9] become '-'."""
    s = F.regexp_replace(F.lower(fold_ascii(c)), "[^a-z0-9]+", "-")
    return F.regexp_replace(s, "^-+|-+$", "")


def search_text(name: Column, city: Column, state: Column) -> Column:
    """Accent-free lower-case ``name city state``; blanks stay when a part is null."""
    joined = F.concat(name, F.lit(" "), F.coalesce(city, F.lit("")), F.lit(" "),
                      F.coalesce(state, F.lit("")))
    return fold_ascii(F.lower(joined))


def decode_entities(c: Column) -> Column:
    """Decode named, decimal and hexadecimal HTML character references."""
    out = c
    for ent, ch in LISTING_ENTITIES:
        out = F.replace(out, F.lit(ent), F.lit(ch))
    # Numeric references: replace each distinct one by its code point.
    def decimal_refs(s):
        return F.aggregate(
            F.array_distinct(F.regexp_extract_all(s, F.lit("&#([0-9]+);"), 1)), s,
            lambda acc, n: F.replace(acc, F.concat(F.lit("&#"), n, F.lit(";")),
                                     _code_point_char(F.conv(n, 10, 16))))

    def hex_refs(s):
        return F.aggregate(
            F.array_distinct(F.regexp_extract_all(s, F.lit("&#[xX]([0-9a-fA-F]+);"), 1)), s,
            lambda acc, h: F.replace(
                F.replace(acc, F.concat(F.lit("&#x"), h, F.lit(";")), _code_point_char(h)),
                F.concat(F.lit("&#X"), h, F.lit(";")), _code_point_char(h)))

    out = _bind(_bind(out, decimal_refs), hex_refs)
    # '&amp;' last so that '&amp;lt;' stays '&lt;'.
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def _bind(value: Column, body) -> Column:
    return F.transform(F.array(value), body).getItem(0)


def _code_point_char(hex_digits: Column) -> Column:
    """The character of a code point; U+FFFD where there is none."""
    number = F.conv(hex_digits, 16, 10).cast("long")
    valid = (number > 0) & (number <= 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    digits = F.when(valid, F.right(F.concat(F.lit("00000000"), hex_digits), F.lit(8))).otherwise(F.lit("0000FFFD"))
    return F.decode(F.unhex(digits), "UTF-32")


def collapse_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"[\s\u00a0]+", " ")


def html_to_text(html: Column) -> Column:
    """Visible text of a page: no script/style, tags as blanks, blanks collapsed, entities decoded."""
    s = F.regexp_replace(html, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    s = F.regexp_replace(s, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    s = F.regexp_replace(s, r"<[^>]*>", " ")
    s = F.regexp_replace(s, r"\s+", " ")
    return decode_entities(s)


def html_title(html: Column) -> Column:
    """Text of the first title element, decoded and trimmed; null when absent or empty."""
    raw = F.regexp_extract(html, r"(?is)<title[^>]*>(.*?)</title\s*>", 1)
    has = html.rlike(r"(?is)<title[^>]*>.*?</title\s*>")
    return _bind(F.trim(collapse_blanks(decode_entities(raw))), lambda t: F.when(has & (F.length(t) > 0), t))


def strip_tags(c: Column) -> Column:
    """Tags removed, entities decoded, blanks collapsed and trimmed."""
    return F.trim(collapse_blanks(decode_entities(F.regexp_replace(c, r"<[^>]*>", " "))))


# ---------------------------------------------------------------------------
# DuckDB twins of the rules above, used by the SQL statements of the jobs.

def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def sql_fold(expr: str) -> str:
    out = f"translate({expr}, {_sql_str(FOLD_FROM + COMBINING_MARKS)}, {_sql_str(FOLD_TO)})"
    for src, dst in FOLD_PAIRS:
        out = f"replace({out}, {_sql_str(src)}, {_sql_str(dst)})"
    return out


SQL_STOP_WORDS = "[" + ", ".join(_sql_str(w) for w in NAME_STOP_WORDS) + "]"


def sql_name_tokens(expr: str) -> str:
    return (f"list_filter(regexp_extract_all(lower({sql_fold(expr)}), '[a-z0-9]+'), "
            f"lambda t: NOT list_contains({SQL_STOP_WORDS}, t))")


def sql_name_key(expr: str) -> str:
    return f"array_to_string(list_sort({sql_name_tokens(expr)}), ' ')"


def sql_slug(expr: str) -> str:
    s = f"regexp_replace(lower({sql_fold(expr)}), '[^a-z0-9]+', '-', 'g')"
    return f"regexp_replace({s}, '^-+|-+$', '', 'g')"


def sql_search_text(name: str, city: str, state: str) -> str:
    return sql_fold(f"lower({name} || ' ' || coalesce({city}, '') || ' ' || coalesce({state}, ''))")


def sql_decode_entities(expr: str) -> str:
    out = expr
    for ent, ch in LISTING_ENTITIES:
        out = f"replace({out}, {_sql_str(ent)}, {_sql_str(ch)})"
    return f"replace({out}, '&amp;', '&')"


def sql_html_to_text(expr: str) -> str:
    s = f"regexp_replace({expr}, '(?is)<script\\b[^>]*>.*?</script\\s*>', '', 'g')"
    s = f"regexp_replace({s}, '(?is)<style\\b[^>]*>.*?</style\\s*>', '', 'g')"
    s = f"regexp_replace({s}, '<[^>]*>', ' ', 'g')"
    s = f"regexp_replace({s}, '\\s+', ' ', 'g')"
    return sql_decode_entities(s)
