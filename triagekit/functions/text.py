"""Text column expressions, all JVM-side (no Python UDFs).

Patterns are Java regular expressions. ``(?U)`` makes ``\\s``, ``\\d`` and
``\\w`` Unicode-aware, matching Python's ``str`` semantics; ``(?d)`` makes
``\\n`` the only line end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of two or more Unicode letters, digits or underscores.
TOKEN = r"[\p{L}\p{N}_]{2,}"
# Characters Python's \w matches, used to build Unicode word boundaries.
WORD = r"[\p{L}\p{N}_]"
WORD_BOUNDARY = rf"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"

# Leading or trailing Unicode white space (Python's str.strip()).
STRIP = r"(?U)\A\s+|\s+\z"

# Personal-data patterns of the dataset checks.
EMAIL = rf"(?iU){WORD_BOUNDARY}[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{{2,}}{WORD_BOUNDARY}"
PHONE = r"(?U)\d{3}\)?[\s.-]?\d{3}[\s.-]?\d{4}"
NAME = rf"(?U){WORD_BOUNDARY}[A-Z][a-z]+(?:\s+[A-Z][a-z]+){{1,2}}{WORD_BOUNDARY}"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (tabs, newlines, no-break spaces); keep null."""
    return F.regexp_replace(col_(c), F.lit(STRIP), F.lit(""))


def empty_if_null(c: Column | str) -> Column:
    return F.coalesce(col_(c), F.lit(""))


def classifier_text(subcategory: Column | str = "subcategory",
                    description: Column | str = "description") -> Column:
    """Classifier input: subject, one space, description; nulls count as empty."""
    return F.concat(empty_if_null(subcategory), F.lit(" "), empty_if_null(description))


def retrieval_text(subcategory: Column | str = "subcategory",
                   description: Column | str = "description") -> Column:
    """Search text: subject, a full stop and a space, then the description (null as empty)."""
    return F.concat(col_(subcategory), F.lit(". "), empty_if_null(description))


def tokens(text: Column | str) -> Column:
    """Lower-cased word tokens of two or more characters, in text order."""
    return F.regexp_extract_all(F.lower(col_(text)), F.lit(TOKEN), 0)


def ngrams_of(toks: Column | str) -> Column:
    """Tokens in order, then adjacent-token bigrams joined by one space."""
    toks = col_(toks)
    bigrams = F.filter(
        F.zip_with(toks, F.slice(toks, 2, F.size(toks)), lambda a, b: F.concat(a, F.lit(" "), b)),
        lambda x: x.isNotNull(),
    )
    return F.concat(toks, bigrams)


def ngram_terms(text: Column | str) -> Column:
    """Unigrams in text order, then adjacent-token bigrams joined by one space.

    For large inputs prefer projecting :func:`tokens` once and applying
    :func:`ngrams_of` to it, so the tokenizer runs once per text.
    """
    return ngrams_of(tokens(text))


def slugify(c: Column | str) -> Column:
    """Lower-case, every character outside a-z0-9 becomes '_', outer '_' stripped."""
    return F.btrim(F.regexp_replace(F.lower(col_(c)), F.lit("[^a-z0-9]"), F.lit("_")), F.lit("_"))


def title_case(c: Column | str) -> Column:
    """Python-style title case: first letter of each run of letters upper, rest lower."""
    runs = F.regexp_extract_all(col_(c), F.lit(r"\p{L}+|[^\p{L}]+"), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 2147483647))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def utc_iso(ts: Column | str) -> Column:
    """ISO 8601 in UTC with microseconds, independent of the session time zone."""
    micros = F.unix_micros(col_(ts))
    day = F.floor(micros / F.lit(86_400_000_000))
    tod = micros - day * F.lit(86_400_000_000)
    hh = F.floor(tod / F.lit(3_600_000_000))
    mm = F.floor((tod % F.lit(3_600_000_000)) / F.lit(60_000_000))
    ss = F.floor((tod % F.lit(60_000_000)) / F.lit(1_000_000))
    us = tod % F.lit(1_000_000)
    return F.when(
        col_(ts).isNotNull(),
        F.concat(
            F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
            F.lpad(hh.cast("string"), 2, "0"), F.lit(":"),
            F.lpad(mm.cast("string"), 2, "0"), F.lit(":"),
            F.lpad(ss.cast("string"), 2, "0"), F.lit("."),
            F.lpad(us.cast("string"), 6, "0"), F.lit("Z"),
        ),
    )


def percent_display(value: Column | str) -> Column:
    """``value * 100`` with two decimals and a '%' sign.

    The product is first printed with 15 significant digits, then rounded half
    away from zero on that decimal value, so binary noise never flips a digit.
    Null stays null.
    """
    printed = F.when(col_(value).isNotNull(), F.format_string("%.15g", col_(value) * F.lit(100.0)))
    scaled = printed.cast("decimal(38,18)")
    return F.concat(F.round(scaled, 2).cast("decimal(38,2)").cast("string"), F.lit("%"))


def score_percent(value: Column | str) -> Column:
    """Confidence as a percentage, or 'Not available' when missing."""
    return F.coalesce(percent_display(value), F.lit("Not available"))


def clean_category(c: Column | str) -> Column:
    """Drop a surrounding ['...'] wrapper; null or empty shows 'Not available'."""
    unwrapped = F.regexp_replace(col_(c), F.lit(r"(?s)\A\['(.*)'\]\z"), F.lit("$1"))
    return F.when(col_(c).isNull() | (col_(c) == F.lit("")), F.lit("Not available")).otherwise(unwrapped)
