"""Ingest of raw comma-separated log lines into typed records.

The files have no header and no quoting. A line is split on every comma,
each used field is stripped of characters with code point 32 or below at both
ends, and numeric fields must be an optional sign and ASCII digits that fit
the type. Lines that fail are set aside with their ``line_no`` rather than
stopping the job, so one bad line never blocks a day of data.

Everything is a built-in expression over a ``value`` column, so the same code
serves a batch table, a file stream and a message topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.text import strict_int, strict_long, strip_control


@dataclass(frozen=True)
class Layout:
    """Field names and types of one comma-separated file, in file order."""

    kind: str
    fields: tuple[tuple[str, str], ...]

    @property
    def width(self) -> int:
        return len(self.fields)


# Behaviour file: user_id,item_id,category_id,behavior,epoch_s
BEHAVIOR_LAYOUT = Layout(
    "behavior",
    (("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"), ("behavior", "string"), ("epoch_s", "bigint")),
)
# Ad click file: user_id,ad_id,province,city,epoch_s
AD_CLICK_LAYOUT = Layout(
    "ad_click",
    (("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"), ("city", "string"), ("epoch_s", "bigint")),
)
# Login file: user_id,ip,event_type,epoch_s
LOGIN_LAYOUT = Layout(
    "login",
    (("user_id", "bigint"), ("ip", "string"), ("event_type", "string"), ("epoch_s", "bigint")),
)

LAYOUTS = {layout.kind: layout for layout in (BEHAVIOR_LAYOUT, AD_CLICK_LAYOUT, LOGIN_LAYOUT)}


def _typed_field(raw: Column, type_name: str) -> Column:
    value = strip_control(raw)
    if type_name == "bigint":
        return strict_long(value)
    if type_name == "int":
        return strict_int(value)
    return value


def _parsed_columns(value: Column, layout: Layout) -> tuple[list[Column], Column]:
    parts = F.split(value, ",", -1)
    cols: list[Column] = []
    ok = F.size(parts) >= F.lit(layout.width)
    for i, (name, type_name) in enumerate(layout.fields):
        raw = F.get(parts, i)
        typed = _typed_field(raw, type_name)
        cols.append(typed.alias(name))
        if type_name != "string":
            ok = ok & typed.isNotNull()
    return cols, F.coalesce(ok, F.lit(False))


def tag_lines(lines: DataFrame, layout: Layout, value_col: str = "value") -> DataFrame:
    """Parse every line by ``layout`` and add ``well_formed``; typed columns are null when it is false."""
    cols, ok = _parsed_columns(F.col(value_col), layout)
    extra = [c for c in lines.columns if c != value_col]
    return lines.select(*extra, F.col(value_col), ok.alias("well_formed"), *cols)


def parse_lines(lines: DataFrame, layout: Layout, value_col: str = "value", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Typed rows of the well-formed lines, with the ``keep`` columns in front."""
    tagged = tag_lines(lines.select(*keep, value_col), layout, value_col)
    names = [name for name, _ in layout.fields]
    return tagged.where("well_formed").select(*keep, *names)


def malformed_lines(lines: DataFrame, layout: Layout, value_col: str = "value", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """The lines that fail ``layout``, unchanged, for a quarantine table."""
    _, ok = _parsed_columns(F.col(value_col), layout)
    return lines.where(~ok).select(*keep, value_col)


def lines_of_kind(csv_lines: DataFrame, kind: str) -> DataFrame:
    """The raw lines of one source file from a table of mixed ``kind`` lines."""
    return csv_lines.where(F.col("kind") == F.lit(kind))


def parse_behavior_lines(csv_lines: DataFrame) -> DataFrame:
    """Typed behaviour records from the ``behavior`` lines."""
    return parse_lines(lines_of_kind(csv_lines, "behavior"), BEHAVIOR_LAYOUT)


def parse_ad_click_lines(csv_lines: DataFrame) -> DataFrame:
    """Typed ad click records from the ``ad_click`` lines."""
    return parse_lines(lines_of_kind(csv_lines, "ad_click"), AD_CLICK_LAYOUT)


def parse_login_lines(csv_lines: DataFrame) -> DataFrame:
    """Typed login records from the ``login`` lines."""
    return parse_lines(lines_of_kind(csv_lines, "login"), LOGIN_LAYOUT)


def malformed_csv_lines(csv_lines: DataFrame) -> DataFrame:
    """Every line that fails the layout its ``kind`` names; unknown kinds fail too."""
    ok = F.lit(False)
    for kind, layout in LAYOUTS.items():
        _, layout_ok = _parsed_columns(F.col("value"), layout)
        ok = F.when(F.col("kind") == F.lit(kind), layout_ok).otherwise(ok)
    return csv_lines.where(~F.coalesce(ok, F.lit(False))).select("line_no", "kind", "value")


# Reference SQL (DuckDB) for the tests. Fields are split on ',' and stripped of
# characters with code point <= 32; numbers are [+-]digits that fit the type.
_STRIP = "regexp_replace(f[{i}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _num(i: int, type_name: str) -> str:
    s = _STRIP.format(i=i)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {type_name}) END"


_BEHAVIOR_FIELDS = (
    f"{_num(1, 'BIGINT')} AS user_id, {_num(2, 'BIGINT')} AS item_id, {_num(3, 'INTEGER')} AS category_id, "
    f"{_STRIP.format(i=4)} AS behavior, {_num(5, 'BIGINT')} AS epoch_s"
)
_AD_CLICK_FIELDS = (
    f"{_num(1, 'BIGINT')} AS user_id, {_num(2, 'BIGINT')} AS ad_id, {_STRIP.format(i=3)} AS province, "
    f"{_STRIP.format(i=4)} AS city, {_num(5, 'BIGINT')} AS epoch_s"
)
_LOGIN_FIELDS = (
    f"{_num(1, 'BIGINT')} AS user_id, {_STRIP.format(i=2)} AS ip, {_STRIP.format(i=3)} AS event_type, "
    f"{_num(4, 'BIGINT')} AS epoch_s"
)


def _parsed_sql(kind: str, fields: str, width: int, checks: str) -> str:
    return f"""
SELECT * EXCLUDE (n) FROM (
  SELECT line_no, len(f) AS n, {fields}
  FROM (SELECT line_no, string_split(value, ',') AS f FROM csv_lines WHERE kind = '{kind}'))
WHERE n >= {width} AND {checks}
"""


PARSE_BEHAVIOR_LINES_SQL = _parsed_sql(
    "behavior", _BEHAVIOR_FIELDS, 5, "user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND epoch_s IS NOT NULL"
)
PARSE_AD_CLICK_LINES_SQL = _parsed_sql(
    "ad_click", _AD_CLICK_FIELDS, 5, "user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL"
)
PARSE_LOGIN_LINES_SQL = _parsed_sql("login", _LOGIN_FIELDS, 4, "user_id IS NOT NULL AND epoch_s IS NOT NULL")

MALFORMED_CSV_LINES_SQL = f"""
SELECT line_no, kind, value FROM csv_lines
WHERE line_no NOT IN (SELECT line_no FROM ({PARSE_BEHAVIOR_LINES_SQL})
                      UNION ALL SELECT line_no FROM ({PARSE_AD_CLICK_LINES_SQL})
                      UNION ALL SELECT line_no FROM ({PARSE_LOGIN_LINES_SQL}))
"""

PUBLISH_LINES_TO_TOPIC_SQL = """
SELECT CAST(NULL AS VARCHAR) AS record_key, value AS record_value FROM csv_lines WHERE kind = 'behavior'
"""
