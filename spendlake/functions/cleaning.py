"""Column expressions that clean export text.

Every function takes and returns a ``Column`` built only from Spark's
native functions, so the work stays inside whole-stage code generation
(the mojibake repair is guarded so that its interpreted fold only runs on
values that carry a marker).  Regular expressions are anchored with
``\\A`` and ``\\z``: Java's ``$`` also matches before a final line break,
which would let ``'12\\n'`` pass as a number.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.schema import COORD_TYPE, MONEY_TYPE

# Month/day/year as the export writes it: 1-2 digit month and day, 4-digit year.
US_DATE_SHAPE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Plain decimal number: optional minus, digits, optional dot and digits.
DECIMAL_SHAPE = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Characters that mark text as possibly UTF-8 misread as Latin-1.
MOJIBAKE_MARKERS = "ÃÂâ"
# ASCII whitespace as the staging rules define it: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE_RUN = "[ \t\n\u000b\f\r]+"
# Text without any of these has nothing to collapse.
COLLAPSIBLE = ["  ", "\t", "\n", "\u000b", "\f", "\r"]
# ZIP or ZIP+4.
US_ZIP_SHAPE = r"\A[0-9]{5}(-[0-9]{4})?\z"
MOJIBAKE_MAX_ROUNDS = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; '' stays ''."""
    return F.trim(_col(c))


def parse_us_date(c: Column | str) -> Column:
    """Parse untrimmed ``M/D/YYYY`` text to a date, or null.

    Impossible dates (``2/30/2013``) and year 0000 give null rather than
    failing the job.
    """
    c = _col(c)
    return F.when(
        c.rlike(US_DATE_SHAPE) & ~c.endswith("/0000"),
        F.try_to_date(c, "M/d/yyyy"),
    )


def parse_yes_no(c: Column | str) -> Column:
    """Exactly 'YES' is true, exactly 'NO' false, anything else null."""
    c = _col(c)
    return F.when(c == "YES", F.lit(True)).when(c == "NO", F.lit(False))


def parse_decimal_text(c: Column | str, dtype: str = MONEY_TYPE) -> Column:
    """Strict number grammar after stripping outer spaces.

    Accepts an optional minus, digits and an optional fraction; ``+5``,
    ``.5``, ``5.``, ``1e3`` and ``1,000`` give null.  The cast rounds half
    away from zero to the type's scale and yields null on overflow.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast(dtype))


def parse_money(c: Column | str, dtype: str = MONEY_TYPE) -> Column:
    """Money text such as ``$1,234.56`` or ``($25.00)`` to a decimal.

    Outer spaces are stripped; a value wrapped in parentheses is negative;
    every ``(``, ``)``, ``$`` and ``,`` is then deleted and the rest must
    follow the strict number grammar (with no second trim, so ``$ 5`` is
    null).
    """
    t = strip_spaces(c)
    wrapped = t.startswith("(") & t.endswith(")")
    cleaned = F.translate(t, "()$,", "")
    number = F.when(cleaned.rlike(DECIMAL_SHAPE), cleaned.try_cast(dtype))
    return F.when(wrapped, -number).otherwise(number)


def _contains_any(c: Column, parts: Iterable[str]) -> Column:
    """Whether the text holds one of ``parts``; far cheaper on long texts than a regular expression."""
    return reduce(or_, [c.contains(part) for part in parts])


# Text made only of Latin-1 characters that holds at least one marker.
REPAIRABLE = f"\\A[\\x00-\\xFF]*[{MOJIBAKE_MARKERS}][\\x00-\\xFF]*\\z"


def mojibake_round(c: Column | str) -> Column:
    """One repair round: re-read marked Latin-1 text as UTF-8 if that is valid."""
    c = _col(c)
    reread = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(c.rlike(REPAIRABLE), reread), c)


def repair_mojibake(c: Column | str, rounds: int = MOJIBAKE_MAX_ROUNDS) -> Column:
    """Undo UTF-8 text that was read as Latin-1, up to ``rounds`` times.

    A round runs only while the text holds a marker and nothing above
    U+00FF; invalid UTF-8 keeps the last good value.  Because a round on
    an unchanged value is a no-op, a fixed number of rounds equals the
    stop-on-no-change loop.  The fold is an interpreted higher-order
    function, so it is only entered for marked values.
    """
    c = _col(c)
    folded = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), c, lambda acc, _i: mojibake_round(acc))
    return F.when(has_mojibake_marker(c), folded).otherwise(c)


def with_mojibake_repaired(df: DataFrame, cols: list[str], rounds: int = MOJIBAKE_MAX_ROUNDS) -> DataFrame:
    """Repair ``cols`` of ``df`` in place, in a single projection.

    A projection per round would copy every column of every row each time,
    which costs more than the repair itself.
    """
    return df.withColumns({c: repair_mojibake(c, rounds) for c in cols})


def has_mojibake_marker(c: Column | str) -> Column:
    return _contains_any(_col(c), MOJIBAKE_MARKERS)


def collapse_whitespace(c: Column | str) -> Column:
    """Strip outer spaces, then turn each ASCII whitespace run into one space.

    Trimming comes first, so ``'a\\n'`` becomes ``'a '``; an empty result is
    null.
    """
    t = strip_spaces(c)
    collapsed = F.when(_contains_any(t, COLLAPSIBLE), F.regexp_replace(t, ASCII_WHITESPACE_RUN, " ")).otherwise(t)
    return F.nullif(collapsed, F.lit(""))


def zip5(c: Column | str) -> Column:
    """First five characters of the trimmed zip when they are all digits."""
    t = strip_spaces(c)
    return F.when(t.rlike(r"\A[0-9]{5}"), F.substring(t, 1, 5))


def is_foreign_zip(c: Column | str) -> Column:
    """True for a present zip that is neither ZIP nor ZIP+4; null gives false."""
    t = strip_spaces(c)
    return F.coalesce(t.isNotNull() & ~t.rlike(US_ZIP_SHAPE), F.lit(False))


def location_parts(c: Column | str) -> dict[str, Column]:
    """Split ``zip LF (lat, lon)`` into zip, latitude and longitude.

    The first line is the zip ('' gives null).  The rest after the first
    line feed loses its parentheses and splits at its first comma; each side follows the strict
    number grammar and is rounded to six places.
    """
    c = _col(c)
    first_line = F.substring_index(c, "\n", 1)
    # Everything after the first line feed ('' when there is none).
    lf = F.instr(c, "\n")
    second_line = F.when(lf > 0, F.substring(c, lf + 1, F.lit(1 << 30))).otherwise(F.lit(""))
    coords = F.translate(second_line, "()", "")
    lat_text = F.substring_index(coords, ",", 1)
    # The longitude is everything after the first comma.
    lon_text = F.when(
        coords.contains(","),
        F.substring(coords, F.instr(coords, ",") + 1, F.lit(1 << 30)),
    )
    return {
        "location_zip": F.nullif(first_line, F.lit("")),
        "location_lat": parse_decimal_text(lat_text, COORD_TYPE),
        "location_lon": parse_decimal_text(lon_text, COORD_TYPE),
    }


def fiscal_year_label(d: Column | str, start_month: int = 7) -> Column:
    """Label ``Y-(Y+1)`` of the fiscal year starting in ``start_month``."""
    d = _col(d)
    y = F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)
    return F.format_string("%04d-%04d", y, y + 1)


def fiscal_quarter(d: Column | str, start_month: int = 7) -> Column:
    """Quarter 1-4 of the fiscal year that starts in ``start_month``."""
    d = _col(d)
    return (F.pmod(F.month(d) - start_month, F.lit(12)) / 3).cast("int") + 1
