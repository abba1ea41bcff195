"""Column expressions for scraped text.

All of these compile to JVM expressions inside whole-stage codegen; none calls Python.
Scraped text is dirty, so every parse uses ``try_`` forms and yields NULL, never an
error, on text it cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marktspur.schemas import PRICE

# White space as Python's str.isspace() sees it: Unicode White_Space plus the four
# ASCII information separators (U+001C..U+001F).
WS_CLASS = r"[\s\x1c-\x1f]"


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (non-breaking space included)."""
    return F.regexp_replace(col, rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Collapse every run of Unicode white space to one space, then strip."""
    return ustrip(F.regexp_replace(col, rf"(?U){WS_CLASS}+", " "))


def empty_to_null(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def parse_price(text: Column) -> Column:
    """German price text -> decimal(10,2) euros; NULL when the text names no price.

    Rules, first match wins: NULL or empty -> NULL; contains 'verschenken' -> 0.00;
    contains 'tausche' or is just 'vb' -> NULL; else the first run of digits, dots and
    commas is read.  With a comma, dots are thousands separators and the comma is the
    decimal point; without one, dots are dropped only when exactly three characters
    follow the last dot.  The value is rounded half up to cents; a run that is not a
    number, or a value too large for decimal(10,2), gives NULL.
    """
    lower = F.lower(text)
    run = F.regexp_extract(text, r"([0-9.,]+)", 1)
    last_group = F.substring_index(run, ".", -1)
    normal = (F.when(run.contains(","), F.translate(F.regexp_replace(run, r"\.", ""), ",", "."))
              .when(run.contains(".") & (F.length(last_group) == 3), F.regexp_replace(run, r"\.", ""))
              .otherwise(run))
    is_number = normal.rlike(r"^[0-9]*\.?[0-9]*$") & normal.rlike(r"[0-9]")
    value = normal.try_cast("decimal(38,18)")
    price = F.round(value, 2).try_cast(PRICE)
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast(PRICE))
            .when(lower.contains("verschenken"), F.lit(0).cast(PRICE))
            .when(lower.contains("tausche") | (F.trim(lower) == "vb"), F.lit(None).cast(PRICE))
            .when((run == "") | ~is_number, F.lit(None).cast(PRICE))
            .otherwise(price))


def form_encode(col: Column) -> Column:
    """HTML-form encoding of a text: UTF-8 bytes, space -> '+', unreserved kept.

    ``url_encode`` follows Java's URLEncoder, which keeps '*' and escapes '~'; the
    form encoding here keeps '~' and escapes '*', so those two are swapped back.
    """
    encoded = F.url_encode(col)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def quote_regex_literal(col: Column) -> Column:
    """A regex matching the text literally (``\\Q...\\E``, with embedded ``\\E`` split)."""
    return F.concat(F.lit(r"\Q"), F.replace(col, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


WORD_CHAR = r"[\p{L}\p{N}_]"


def whole_word_pattern(keyword_lc: Column) -> Column:
    """Regex for the keyword as whole words: a word boundary at each end of the match.

    A boundary means the keyword's edge character and its neighbour in the title (or
    the string edge) are one word and one non-word character; word characters are
    Unicode letters, digits and underscore.  So 'uhr' matches 'alte uhr' but not
    'menüuhr', and a keyword ending in ')' needs a word character right after it.
    """
    first_is_word = F.substring(keyword_lc, 1, 1).rlike(rf"^{WORD_CHAR}$")
    last_is_word = F.substring(keyword_lc, -1, 1).rlike(rf"^{WORD_CHAR}$")
    before = F.when(first_is_word, F.lit(f"(?<!{WORD_CHAR})")).otherwise(F.lit(f"(?<={WORD_CHAR})"))
    after = F.when(last_is_word, F.lit(f"(?!{WORD_CHAR})")).otherwise(F.lit(f"(?={WORD_CHAR})"))
    return F.concat(before, quote_regex_literal(keyword_lc), after)


def exact_avg(col: Column, scale: int = 2, dtype: str = "decimal(10,2)") -> Column:
    """Exact mean of a decimal column rounded half up, NULL when no value is present.

    ``avg`` on decimals rounds to six places first, which can flip the last digit, so
    this divides the exact sum by the count.
    """
    total = F.sum(col)
    count = F.count(col).cast("decimal(20,0)")
    return F.round(F.try_divide(total, count), scale).cast(dtype)
