"""DuckDB SQL fragments that state, by brute force, what the lookups return.

These are test oracles, not part of any job: each query's reference SQL is
assembled from these common table expressions and compared with the Spark job
in the tests. They test every point against every edge of every fence whose
box holds it, with no grid, so they also check the grid index.

Inputs are the raw tables registered as views under their own names.
"""

# E7 value of a text coordinate: trimmed decimal below 1000, 7 places half-up.
def e7_text(col: str) -> str:
    return f"CAST(TRY_CAST({col} AS DECIMAL(10,7)) * 10000000 AS BIGINT)"


# E7 value of a 32-bit float vertex at its shortest printed decimal: the first of
# 6, 7 or 8 significant digits that reads back as the same float, else 9 digits.
def e7_float(col: str) -> str:
    tries = " ".join(f"WHEN CAST(printf('%.{n}g', {col}) AS FLOAT) = {col} THEN printf('%.{n}g', {col})"
                     for n in (6, 7, 8))
    text = f"CASE {tries} ELSE printf('%.9g', {col}) END"
    return f"CAST(CAST({text} AS DECIMAL(10,7)) * 10000000 AS BIGINT)"


PLATE_FENCE_CTES = f"""
plate_v AS (
  SELECT plate_id AS key, sort_id, {e7_float('lng')} AS x, {e7_float('lat')} AS y
  FROM base_plate_coordinates),
plate_r AS (
  SELECT key, x, y, row_number() OVER (PARTITION BY key ORDER BY sort_id, x, y) AS rn,
         count(*) OVER (PARTITION BY key) AS n
  FROM plate_v),
plate_e AS (
  SELECT a.key, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM plate_r a JOIN plate_r b ON a.key = b.key AND b.rn = a.rn % a.n + 1),
plate_box AS (
  SELECT key, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax
  FROM plate_v GROUP BY key)"""

CYCLE_FENCE_CTES = f"""
cycle_v AS (
  SELECT name AS key, sort_id, {e7_text('lng')} AS x, {e7_text('lat')} AS y
  FROM base_consume_cycle_coordinates),
cycle_box AS (
  SELECT key, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax,
         CAST(min(x) + max(x) AS BIGINT) AS sx, CAST(min(y) + max(y) AS BIGINT) AS sy,
         CAST(max(x) - min(x) AS DOUBLE) * CAST(max(x) - min(x) AS DOUBLE)
           + CAST(max(y) - min(y) AS DOUBLE) * CAST(max(y) - min(y) AS DOUBLE) AS r2
  FROM cycle_v GROUP BY key)"""


def points_cte(name: str, table: str, lng: str, lat: str, extra: str = "") -> str:
    """Rows of ``table`` numbered ``rid`` with their E7 point ``px, py`` (null unless both valid)."""
    return f"""
{name} AS (
  SELECT row_number() OVER () AS rid, t.*,
         CASE WHEN {e7_text(lng)} IS NOT NULL AND {e7_text(lat)} IS NOT NULL THEN {e7_text(lng)} END AS px,
         CASE WHEN {e7_text(lng)} IS NOT NULL AND {e7_text(lat)} IS NOT NULL THEN {e7_text(lat)} END AS py
         {extra}
  FROM {table} t)"""


def containment_ctes(points: str, name: str) -> str:
    """``name``: one row per (rid, plate key) whose plate holds the point, with ``on_b``."""
    cross = "((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1))"
    return f"""
{name}_raw AS (
  SELECT p.rid, e.key,
    bool_or(p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
            AND abs({cross}) <= 100000) AS on_b,
    sum(CASE WHEN ((e.y1 >= p.py) <> (e.y2 >= p.py)) AND ((e.y2 > e.y1) = ({cross} < 0))
             THEN 1 ELSE 0 END) AS crossings
  FROM {points} p
  JOIN plate_box b ON p.px BETWEEN b.xmin AND b.xmax AND p.py BETWEEN b.ymin AND b.ymax
  JOIN plate_e e ON e.key = b.key
  GROUP BY p.rid, e.key),
{name} AS (
  SELECT rid, key, on_b FROM {name}_raw WHERE on_b OR crossings % 2 = 1)"""


def located_cte(points: str, pairs: str, name: str) -> str:
    """``name``: every row of ``points`` with ``plate`` = smallest containing key or 0."""
    return f"""
{name} AS (
  SELECT p.*, CAST(coalesce(l.plate, 0) AS INTEGER) AS plate
  FROM {points} p LEFT JOIN (SELECT rid, min(key) AS plate FROM {pairs} GROUP BY rid) l
  ON p.rid = l.rid)"""


def located_plates(table: str, lng: str, lat: str, name: str, extra: str = "") -> str:
    """CTE list ending in ``name``: ``table`` rows with their located ``plate``."""
    return (points_cte(f"{name}_p", table, lng, lat, extra) + ","
            + containment_ctes(f"{name}_p", f"{name}_pairs") + ","
            + located_cte(f"{name}_p", f"{name}_pairs", name))


def nearest_cte(points: str, name: str) -> str:
    """``name``: every row of ``points`` with its nearest-or-holding cycle ``cycle`` ('' if invalid)."""
    d2 = ("(CAST(2 * p.px - c.sx AS DOUBLE) * CAST(2 * p.px - c.sx AS DOUBLE)"
          " + CAST(2 * p.py - c.sy AS DOUBLE) * CAST(2 * p.py - c.sy AS DOUBLE))")
    return f"""
{name}_s AS (
  SELECT p.rid, c.key, {d2} AS d2, c.r2,
         CASE WHEN {d2} <= c.r2 THEN 0.0 ELSE {d2} END AS score
  FROM {points} p JOIN cycle_box c ON p.px IS NOT NULL),
{name}_best AS (
  SELECT rid, arg_min(key, (score, key)) AS cycle, arg_min(d2, (score, key)) AS d2,
         min(score) AS score
  FROM {name}_s GROUP BY rid),
{name} AS (
  SELECT p.*, coalesce(b.cycle, '') AS cycle, b.d2 AS cycle_d2, b.score AS cycle_score
  FROM {points} p LEFT JOIN {name}_best b ON p.rid = b.rid)"""
