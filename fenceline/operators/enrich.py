"""Relational operators of the enrichment jobs: projections, lookups and backfills.

All are plain DataFrame joins and projections. Dimension joins carry no
broadcast hint: Spark broadcasts a side only when its measured or estimated
size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-plans with
run-time sizes), otherwise it shuffles both sides on the key. Skewed fact keys
(a few projects hold a large share of deals) are split by AQE's skew join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, cols: Mapping[str, str | Column | object] | Sequence[str]) -> DataFrame:
    """Select, rename and add constant columns in one projection.

    ``cols`` maps each output name to a source column name, a ``Column`` or a
    plain constant (``{"plate_id": 0, "consume_cycle": ""}`` adds constants).
    A sequence of names simply selects them.
    """
    if not isinstance(cols, Mapping):
        return df.select(*cols)
    exprs = []
    for name, value in cols.items():
        if isinstance(value, Column):
            exprs.append(value.alias(name))
        elif isinstance(value, str) and value in df.columns:
            exprs.append(F.col(value).alias(name))
        else:
            exprs.append(F.lit(value).alias(name))
    return df.select(*exprs)


def typed_area_key(key: str | Column, as_type: str) -> Column:
    """A matched area key as ``string`` ('' on a miss) or ``int`` (0 on a miss or a non-integer key)."""
    k = F.col(key) if isinstance(key, str) else key
    if as_type in ("string", "str"):
        return F.coalesce(k.cast("string"), F.lit(""))
    return F.coalesce(k.cast("string").try_cast(as_type), F.lit(0).cast(as_type))


def any_null(cols: Sequence[str]) -> Column:
    """True when any listed column is null; '' and 0 count as present."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def incomplete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in which any of ``cols`` is null."""
    return df.where(any_null(cols))


def lookup_left(df: DataFrame, dim: DataFrame, on: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Left outer equi-join adding ``cols`` of ``dim``.

    Unmatched rows get nulls; a key listed k times in ``dim`` yields k rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(dim.select(*keys, *cols), keys, "left")


def resolve_hierarchy(df: DataFrame, levels: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner equi-join chain, e.g. row to plate to district; rows missing a level drop out."""
    out = df
    for dim, key in levels:
        out = out.join(dim, key, "inner")
    return out


def one_per_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the ``values`` of the row with the smallest ``order``.

    Written as ``min(struct(order..., values...))``, a partial + final hash
    aggregate, so a key held by many rows is combined before the shuffle.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in values])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in values])


def null_safe_differs(cols: Sequence[str], new_prefix: str) -> Column:
    """True when some column differs from its ``new_prefix`` twin, nulls equal to nulls."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"{new_prefix}{c}"))
    return cond


def backfill_join(target: DataFrame, source: DataFrame, on: str, set_cols: Sequence[str],
                  when_null: Sequence[str], tiebreak: Sequence[str] | None = None,
                  changed_col: str | None = None) -> DataFrame:
    """Update join: replace all of ``set_cols`` together where a source row matches.

    A target row is updated when its ``on`` key equals a source key (null keys
    never match) and any of ``when_null`` is null; it then takes every value of
    ``set_cols`` from the source, nulls included. Other rows are unchanged. When
    several source rows share a key, the one with the smallest ``tiebreak``
    wins. The row count and order of columns of ``target`` are kept;
    ``changed_col``, if given, flags rows whose values actually changed.
    """
    src = one_per_key(source, on, list(tiebreak or [on]), list(set_cols))
    src = src.select(F.col(on), *[F.col(c).alias(f"_new_{c}") for c in set_cols],
                     F.lit(True).alias("_matched"))
    joined = target.join(src, on, "left")
    out = joined.withColumn("_apply", F.col("_matched").isNotNull() & any_null(when_null))
    apply = F.col("_apply")
    if changed_col:
        out = out.withColumn(changed_col, apply & null_safe_differs(set_cols, "_new_"))
    out = out.select(*[F.when(apply, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                       if c in set_cols else F.col(c) for c in out.columns])
    keep = list(target.columns) + ([changed_col] if changed_col else [])
    return out.select(*keep)
