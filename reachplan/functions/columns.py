"""Scalar column expressions for cleaning and features.

Each function maps columns to a column with built-in Spark functions, so the
work stays in whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachplan import config

# Characters a decimal number may consist of: digits, point, signs and exponent
# marks, once surrounding white space is gone. Text made only of these that also parses as
# a double is exactly a decimal number such as ' 7', '5.0', '-.5' or '1e3'.
_DECIMAL_CHARS = "0123456789.+-eE"
_WHOLE_CHARS = "0123456789+-"
# Every character that counts as white space, such as the full-width space.
WHITE_SPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())

# The home city (either spelling), then the district: everything up to the
# last 區 after the city, at least one character before that 區. (?s) lets the
# match run over line breaks inside long address notes.
_DISTRICT = "(?s)(?:" + "|".join(config.HOME_CITY_NAMES) + ")(.+區)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """A column name to look up as it is, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def stripped(c: Column | str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or all-white-space text."""
    c = _col(c)
    return c.isNull() | _only(c, WHITE_SPACE)


def _only(text: Column, chars: str) -> Column:
    """True when the text holds no character outside ``chars``."""
    return F.translate(text, chars, "") == F.lit("")


def _bare(text: Column, chars: str) -> Column:
    """The stripped text if it then holds no character outside ``chars``, else null.

    Stripping costs more than the check, so texts that need none skip it.
    """
    return F.when(_only(text, chars), text).when(_only(stripped(text), chars), stripped(text))


def _truncated_number(text: Column) -> Column:
    """The decimal number in the text truncated toward zero to an int; null otherwise.

    A character check plus a cast is much cheaper than a regular expression
    and accepts the same texts: special values such as NaN, Infinity or hex
    floats fail the character check, and a value too large for an int (an
    infinite one included) fails the integer cast.
    """
    return _bare(text, _DECIMAL_CHARS).try_cast("double").try_cast("int")


def district_of(address: Column | str) -> Column:
    """District of a home-city address, verbatim; null when there is none."""
    return F.nullif(F.regexp_extract(_col(address), _DISTRICT, 1), F.lit(""))


def exam_year(exam_date: Column | str) -> Column:
    """ROC year from the first three characters of a screening date, when they are a whole number."""
    return _bare(F.substring(_col(exam_date), 1, 3), _WHOLE_CHARS).try_cast("int")


def call_year(trace_time: Column | str) -> Column:
    """ROC year of a call from its free-form time; null when unusable.

    Times longer than five characters are cut to their first three; shorter
    ones are read whole. The text must be a finite number, truncated toward
    zero, and at least the smallest ROC year in use.
    """
    t = _col(trace_time)
    text = F.when(F.length(t) > 5, F.substring(t, 1, 3)).otherwise(t)
    year = _truncated_number(text)
    return F.when(year >= config.MIN_ROC_YEAR, year)


def call_year_prefix(trace_time: Column | str) -> Column:
    """Whole-number year read from the first three characters of a raw time."""
    value = _bare(F.substring(_col(trace_time), 1, 3), _DECIMAL_CHARS).try_cast("double")
    year = value.try_cast("int")
    return F.when((value == year) & (year >= config.MIN_ROC_YEAR), year)


def call_state(state: Column | str) -> Column:
    """Call outcome code: blank is -1, a finite number is truncated, else null."""
    s = _col(state)
    return F.when(is_blank(s), F.lit(-1)).otherwise(_truncated_number(s))


def invite_item(invite_items: Column | str) -> Column:
    """Target programme of a call: 3 when the codes contain 3, else 4 when they contain 4."""
    c = _col(invite_items)
    return (
        F.when(c.contains(str(config.REPEAT_PROGRAMME)), F.lit(config.REPEAT_PROGRAMME))
        .when(c.contains(str(config.FIRST_PROGRAMME)), F.lit(config.FIRST_PROGRAMME))
    )


def regularity_threshold(span: Column | str) -> Column:
    """Screenings needed to count as regular over a span of years: floor((span - 1) / 2)."""
    return F.floor((_col(span) - 1) / 2).cast("int")


def outcome_label(state: Column | str) -> Column:
    """1 for a willing answer, 0 for not now, null for every other code."""
    s = _col(state)
    return (
        F.when(s.isin(*config.WILLING_STATES), F.lit(1))
        .when(s.isin(*config.NOT_NOW_STATES), F.lit(0))
    )


def code_point_score(person_id: Column | str) -> Column:
    """Stand-in score in [0, 1): the key's code points summed, mod 1000, over 1000.

    Used to exercise the list-building steps without a fitted model.
    """
    chars = F.split(_col(person_id), "(?!$)")
    total = F.aggregate(
        F.transform(chars, lambda ch: F.ascii(ch).cast("long")),
        F.lit(0).cast("long"),
        lambda acc, v: acc + v,
    )
    return (F.pmod(total, F.lit(1000)) / F.lit(1000.0)).cast("double")


def vector_features(numeric: list[Column], indicators: list[Column]) -> Column:
    """Concatenate numeric values and indicator arrays into one array<double>."""
    return F.concat(F.array(*[c.cast("double") for c in numeric]), *indicators)


def indicators(value: Column | str, levels: tuple) -> Column:
    """One 0/1 double per level, in order; a null or unknown value gives all zeros."""
    v = _col(value)
    return F.array(*[F.when(v == F.lit(level), 1.0).otherwise(0.0) for level in levels])


def position_indicators(position: Column | str, width: Column | str) -> Column:
    """A 0/1 array of the given width with 1.0 at the 1-based position, if any."""
    pos = _col(position)
    return F.transform(
        F.array_repeat(F.lit(0.0), _col(width).cast("int")),
        lambda _x, i: F.when(i + 1 == pos, 1.0).otherwise(0.0),
    )
