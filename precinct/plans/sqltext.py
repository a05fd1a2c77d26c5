"""SQL text fragments for the reference SQL that states what jobs return.

Several jobs carry a SQL statement (a module constant ending in ``_SQL``)
that computes the same rows over the landed tables registered as views
under their table names.  The statements are written for DuckDB and serve
as independent checks of the Spark jobs.  These helpers spell out the shared
cleaning rules (null tokens, outer white space, number and date parsing)
once, so every statement applies them the same way.
"""

from __future__ import annotations

from precinct.functions.text import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
# Unicode white space and the ASCII information separators.
_SPACE = (r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
          r"\x{202F}\x{205F}\x{3000}]")
_YMD = (r"([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}"
        r"(\.[0-9]+)?)? ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?")
_MDY = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?( ?[AaPp][Mm])?)?"


def nullify(col: str) -> str:
    return f"(CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END)"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def parse_double(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)"
            f"([eE][+-]?[0-9]+)?') THEN TRY_CAST({expr} AS DOUBLE) END)")


def parse_long(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_extract({expr}, '^([+-]?[0-9]+)', 1) AS BIGINT) END)")


def date_from_text(col: str) -> str:
    t = f"regexp_replace({nullify(col)}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    parsed = (f"(CASE WHEN regexp_full_match({t}, '{_YMD}') "
              f"THEN CAST(try_strptime(regexp_replace({t}, '^{_YMD}$', '\\1-\\2-\\3'), '%Y-%m-%d') AS DATE) "
              f"WHEN regexp_full_match({t}, '{_MDY}') "
              f"THEN CAST(try_strptime(regexp_replace({t}, '^{_MDY}$', '\\3-\\1-\\2'), '%Y-%m-%d') AS DATE) "
              f"END)")
    return f"(CASE WHEN year({parsed}) >= 1 THEN {parsed} END)"


def date_from_epoch_ms(col: str) -> str:
    v = parse_long(nullify(col))
    return (f"(CASE WHEN {v} BETWEEN -62135596800000 AND 253402300799999 "
            f"THEN CAST(DATE '1970-01-01' + CAST(floor({v} / 86400000) AS INTEGER) AS DATE) END)")


def round_half_even(expr: str, places: int) -> str:
    scale = 10 ** places
    return f"(round_even(({expr}) * {scale}.0, 0) / {scale}.0)"


def york_prepared(radius: float = 500.0) -> str:
    """CTEs ``york`` (prepared rows with the near-site flag) and ``v``
    (rows per variant) over the York occurrences and the sites."""
    r2 = float(radius) ** 2
    cols = {
        "occurrence_type": "Occurrence_Type", "special_grouping": "Special_Grouping",
        "shooting": "Shooting", "hate_crime": "Hate_Crime", "status": "Status",
        "location_code": "Location_Code",
    }
    extra = ",\n    ".join(f"{nullify(v)} AS {k}" for k, v in cols.items())
    return f"""york_raw AS (
  SELECT row_id,
    CAST(year({date_from_text('Occurrence_Date')}) AS INTEGER) AS year,
    {strip(nullify('Municipality'))} AS municipality,
    {parse_double(nullify('x'))} AS px,
    {parse_double(nullify('y'))} AS py,
    {extra}
  FROM york_occurrences
),
york AS (
  SELECT r.*, COALESCE(r.px IS NOT NULL AND r.py IS NOT NULL AND EXISTS (
    SELECT 1 FROM sites s
    WHERE (CAST(s.x AS DOUBLE) - r.px) * (CAST(s.x AS DOUBLE) - r.px)
        + (CAST(s.y AS DOUBLE) - r.py) * (CAST(s.y AS DOUBLE) - r.py) <= {r2}), false) AS near_site
  FROM york_raw r
),
v AS (
  SELECT 'all' AS variant, * FROM york
  UNION ALL
  SELECT 'filtered' AS variant, * FROM york WHERE NOT near_site
)"""


def crosstab(counts_cte: str, row_keys: list[str], col_key: str, value: str = "incidents",
             total: str = "total", group: str = "variant") -> str:
    """Densify ``counts_cte`` (group, row keys, column key, n) over seen row
    keys x seen column values per group, zeros included, with row totals."""
    rk = ", ".join(row_keys)
    rk_g = ", ".join(f"g.{k}" for k in row_keys)
    return f"""rk AS (SELECT DISTINCT {group}, {rk} FROM {counts_cte}),
ck AS (SELECT DISTINCT {group}, {col_key} FROM {counts_cte}),
g AS (SELECT rk.*, ck.{col_key} FROM rk JOIN ck USING ({group})),
grid AS (
  SELECT g.{group}, {rk_g}, g.{col_key}, CAST(COALESCE(c.n, 0) AS BIGINT) AS {value}
  FROM g LEFT JOIN {counts_cte} c USING ({group}, {rk}, {col_key})
),
tab AS (
  SELECT *, CAST(SUM({value}) OVER (PARTITION BY {group}, {rk}) AS BIGINT) AS {total} FROM grid
)"""
