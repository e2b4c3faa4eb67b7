"""Scalar Column functions. All are built-in Spark expressions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def midnight(c: ColumnLike) -> Column:
    """The same day at 00:00, as a timestamp without time zone."""
    return F.to_date(_c(c)).cast("timestamp_ntz")


def text_count(c: ColumnLike) -> Column:
    """A count held as text, as bigint: blank text is 0, NULL stays NULL, non-integers are NULL."""
    t = F.trim(_c(c))
    return F.when(t == "", F.lit(0).cast("bigint")).when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))


def valid_text_count(c: ColumnLike) -> Column:
    """True when the text is NULL, blank, or an optional '-' followed by digits that fit a bigint."""
    t = F.trim(_c(c))
    return _c(c).isNull() | (t == "") | (t.rlike(r"^-?[0-9]+$") & t.try_cast("bigint").isNotNull())


def percent(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den * 100 as true division; NULL when either side is NULL or den is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double")) * F.lit(100.0)


def safe_percent(num: ColumnLike, den: ColumnLike) -> Column:
    """Like :func:`percent`, but 0.0 whenever the ratio is undefined. Never NULL."""
    return F.coalesce(F.try_divide(_c(num).cast("double"), _c(den).cast("double")), F.lit(0.0)) * F.lit(100.0)


def percent_unit_divisor(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den * 100 where a NULL or zero divisor counts as 1."""
    d = F.coalesce(F.nullif(_c(den).cast("double"), F.lit(0.0)), F.lit(1.0))
    return _c(num).cast("double") / d * F.lit(100.0)


def loose_equals(c: ColumnLike, literal: str) -> Column:
    """Equality with a literal that ignores case and trailing spaces."""
    return F.lower(F.rtrim(_c(c))) == F.lit(literal.lower().rstrip(" "))


def non_blank(c: ColumnLike) -> Column:
    """True when the text has a character other than trailing spaces; NULL, '' and ' ' fail."""
    return F.coalesce(F.rtrim(_c(c)) != F.lit(""), F.lit(False))


def recode(c: ColumnLike, mapping: dict[str, str]) -> Column:
    """Replace values equal (ignoring case and trailing spaces) to a key; others pass through."""
    out = None
    for key, value in mapping.items():
        cond = loose_equals(c, key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(_c(c)) if out is not None else _c(c)


def split_first_comma(c: ColumnLike) -> tuple[Column, Column]:
    """(text before the first comma, text after it). No comma: (whole text, NULL). Spaces kept."""
    col = _c(c)
    pos = F.instr(col, ",")
    street = F.when(pos > 0, col.substr(F.lit(1), pos - 1)).otherwise(col)
    city = F.when(pos > 0, col.substr(pos + 1, F.length(col)))
    return street, city


def name_part(c: ColumnLike, n: int) -> Column:
    """The n-th dot-separated part from the right, as a four-part object name is read.

    More than four parts make every part NULL; a missing, empty or over-128-character part is NULL.
    """
    parts = F.split(_c(c), r"\.", -1)
    part = F.try_element_at(parts, F.lit(-n))
    ok = (F.size(parts) <= 4) & (F.length(part) > 0) & (F.length(part) <= 128)
    return F.when(ok, part)


def owner_address_parts(c: ColumnLike) -> tuple[Column, Column, Column]:
    """(street, city, state) of an owner address: commas become dots, parts read from the right."""
    dotted = F.replace(_c(c), F.lit(","), F.lit("."))
    return name_part(dotted, 3), name_part(dotted, 2), name_part(dotted, 1)


def sanitize_name(c: ColumnLike) -> Column:
    """Safe layer-name form: dots deleted, other characters outside [A-Za-z0-9_] become '_',
    then each '__' becomes '_' in one left-to-right pass (three underscores become two)."""
    no_dots = F.replace(_c(c), F.lit("."), F.lit(""))
    safe = F.regexp_replace(no_dots, r"[^A-Za-z0-9_]", "_")
    return F.replace(safe, F.lit("__"), F.lit("_"))


def layer_name(state: ColumnLike, dba: ColumnLike, tech: ColumnLike, date: ColumnLike) -> Column:
    """Cleaned layer name of a trade name's footprints: state, trade name, technology and date."""
    return sanitize_name(F.concat_ws("_", _c(state), _c(dba), _c(tech), _c(date)))


def dataset_name(c: ColumnLike) -> Column:
    """Dataset a technology's layers are published to: the last '_'-token of the folder name,
    characters outside [A-Za-z0-9._-] replaced, e.g. 'Fixed Wireless' gives 'Fixed_Wireless'."""
    return F.regexp_replace(F.substring_index(_c(c), "_", -1), r"[^A-Za-z0-9._-]", "_")
