"""Column expressions shared by the jobs.

Every function returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 daily measures that the panel carries and the imputation fills.
MEASURES = [
    "rr", "tn", "tx", "ffm", "um", "etpmon", "etpgrille", "drr", "htn", "htx", "tm", "tmnx",
    "tnsol", "tn50", "tampli", "tntxm", "fxi", "dxi", "hxi", "fxy", "dxy", "hxy", "fxi3s",
    "hxi3s", "un", "hun", "ux", "hux", "dhumi40", "dhumi80", "tsvm", "orag", "brume",
]
# The seven measures used by the model and the summaries.
CORE_MEASURES = ["rr", "tn", "tx", "ffm", "um", "etpmon", "etpgrille"]
# The five measures filled by the nearest-site imputations.
FILL_MEASURES = ["rr", "tn", "tx", "ffm", "um"]

# Mean Earth radius in km (IUGG), used by every distance.
EARTH_RADIUS_KM = 6371.0088

# English month abbreviations, January first.
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def pad_left(c: str | Column, width: int, fill: str = "0") -> Column:
    """Left-pad text shorter than ``width``; longer text is never cut."""
    c = col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)


def region_code(c: str | Column) -> Column:
    """Department code with a one-character code padded to two ('6' -> '06')."""
    return pad_left(c, 2)


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != "", c)


def parse_decimal(c: str | Column) -> Column:
    """Text with a decimal comma or point to double; junk gives NULL."""
    text = strip_edges(F.replace(col(c), F.lit(","), F.lit(".")))
    return nan_to_null(text.try_cast("double"))


def title_case(c: str | Column) -> Column:
    """Title-case as Python's ``str.title``: a letter after a non-letter is upper-cased."""
    pieces = F.split(col(c), r"(?<=[^\p{L}])(?=\p{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even on the binary value, unscale."""
    scale = float(10 ** places)
    return F.rint(col(c) * scale) / scale


def unit_vector(lat: str | Column, lon: str | Column) -> list[Column]:
    """x, y, z of the point on the unit sphere."""
    la, lo = F.radians(col(lat)), F.radians(col(lon))
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km by the haversine formula."""
    la1, lo1, la2, lo2 = (F.radians(col(x)) for x in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def chord_for_km(km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Straight-line (chord) length on the unit sphere for a great-circle distance."""
    return 2 * math.sin(min(km / radius, math.pi) / 2)


def month_abbr(month: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBR]), col(month))


def thousands(c: str | Column) -> Column:
    """Integer text with ',' between groups of three digits."""
    return F.format_number(col(c), 0)


def compact_date(c: str | Column) -> Column:
    """Parse ``yyyyMMdd`` text; impossible dates give NULL."""
    return F.try_to_date(col(c), "yyyyMMdd")


# Notations of a time in text: the pattern and which groups hold year, month and day.
TIME_NOTATIONS = [
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", (1, 2, 3)),
    (r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$", (3, 2, 1)),
]


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date that three numbers or texts name; impossible or missing parts give NULL."""
    parts = [col(c).try_cast("int") for c in (year, month, day)]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def parse_time(text: str | Column) -> Column:
    """A time without zone in any of ``TIME_NOTATIONS``, told apart row by row.
    Impossible dates give NULL, never a shifted date."""
    def read(pattern: str, places: tuple[int, int, int]) -> Column:
        parts = [F.regexp_extract(col(text), pattern, g).try_cast("int") for g in (*places, 4, 5, 6)]
        return F.try_make_timestamp_ntz(*parts)
    return F.coalesce(*[read(*notation) for notation in TIME_NOTATIONS])


def seeded_unit(seed: int, *cols: str | Column) -> Column:
    """A deterministic value in [0, 1) from the hash of the columns and a seed."""
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def sql_double(v: float) -> str:
    """A SQL double literal that reads back as exactly ``v``."""
    return f"{float(v)!r}D"


def sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def bin_index_sql(x: str, edges: list[float]) -> str:
    """SQL for the number of sorted ``edges`` below the expression ``x``: a
    balanced tree of comparisons (a binary search in generated code)."""
    def build(lo: int, hi: int) -> str:
        if lo == hi:
            return str(lo)
        mid = (lo + hi) // 2
        return f"CASE WHEN {x} <= {sql_double(edges[mid])} THEN {build(lo, mid)} ELSE {build(mid + 1, hi)} END"
    return build(0, len(edges)) if edges else "0"


def bin_index(name: str, edges: list[float]) -> Column:
    """Number of sorted ``edges`` below the column ``name``. The expression is
    written as SQL and parsed once, however many edges there are."""
    return F.expr(bin_index_sql(sql_name(name), edges))
