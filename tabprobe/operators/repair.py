"""Repair actions, their validation, and the score-and-repair loop.

A repair list is a short, user-supplied sequence of actions. Each action reads
its statistics (quartiles, medians, minimum) from the table the previous action
left, so actions are applied one after another; each adds one projection to the
plan, and Catalyst fuses consecutive projections into one. Long chains are
stored (checkpointed) every ``CHAIN_LIMIT`` actions so the plan stays short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprobe.config import DEFAULT, Thresholds
from tabprobe.functions import col, field_type, finite, is_floating_type, is_numeric_type, is_text_type
from tabprobe.operators.cleaning import STRATEGIES, fill_expr, apply_fills, fill_values
from tabprobe.operators.stats import profile_numeric
from tabprobe.session import materialize

ACTIONS = ("drop_column", "fill_missing", "log_transform", "cap_outliers")
CHAIN_LIMIT = 8


class RepairError(ValueError):
    """A requested action cannot be applied (unknown strategy, text column)."""


def _replace(df: DataFrame, name: str, expr) -> DataFrame:
    return df.select(*[expr.alias(name) if f.name == name else col(f.name) for f in df.schema.fields])


def drop_column(df: DataFrame, column: str) -> DataFrame:
    """Remove the column named exactly ``column``; an unknown name changes nothing."""
    if field_type(df, column) is None:
        return df
    return df.select(*[col(f.name) for f in df.schema.fields if f.name != column])


def fill_missing(df: DataFrame, column: str, strategy: str | None = "median") -> DataFrame:
    """Fill NULL and NaN of one numeric column with its median (default) or mean."""
    strategy = strategy or "median"
    if strategy not in STRATEGIES:
        raise RepairError(f"unknown fill strategy {strategy!r}; use 'median' or 'mean'")
    dt = field_type(df, column)
    if dt is None:
        return df
    if not is_numeric_type(dt):
        raise RepairError(f"cannot fill text column {column!r} with a {strategy}")
    return apply_fills(df, fill_values(df, [column], strategy))


def log_transform(df: DataFrame, column: str) -> DataFrame:
    """ln(1 + x) on a numeric column; any negative value leaves the table unchanged."""
    dt = field_type(df, column)
    if dt is None or not is_numeric_type(dt):
        return df
    lowest = df.agg(F.min(col(column).cast("double")).alias("m")).collect()[0]["m"]
    if lowest is not None and lowest < 0:
        return df
    return _replace(df, column, F.log1p(col(column).cast("double")))


def _clip(column: str, dt, lo: float, hi: float):
    c = col(column).cast("double")
    keep = c.isNull() | F.isnan(c) if is_floating_type(dt) else c.isNull()
    return F.when(keep, c).when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def outlier_bounds(df: DataFrame, column: str) -> tuple[float, float] | None:
    """Interquartile fences, or mean +/- 3 deviations when the quartiles coincide.

    None when the column has no finite value, or both spreads are 0.
    """
    return _bounds(profile_numeric(df, [column], quantiles=(0.25, 0.75))[0])


def _bounds(s) -> tuple[float, float] | None:
    if s.n == 0:
        return None
    q1, q3 = s.quantiles[0.25], s.quantiles[0.75]
    iqr = q3 - q1
    if iqr > 0:
        return q1 - 1.5 * iqr, q3 + 1.5 * iqr
    if not s.std:
        return None
    return s.mean - 3 * s.std, s.mean + 3 * s.std


def cap_outliers(df: DataFrame, column: str) -> DataFrame:
    """Clip to the interquartile fences (or the 3-sigma band when IQR is 0).

    Rows, NULLs and NaN stay; infinities are clipped; the column becomes double.
    """
    dt = field_type(df, column)
    if dt is None or not is_numeric_type(dt):
        return df
    bounds = outlier_bounds(df, column)
    if bounds is None:
        return df
    return _replace(df, column, _clip(column, dt, *bounds))


def cap_outliers_iqr(df: DataFrame, column: str) -> DataFrame:
    return cap_outliers(df, column)


def cap_outliers_sigma(df: DataFrame, column: str) -> DataFrame:
    """Clip to mean +/- 3 sample deviations; unchanged when the deviation is 0."""
    dt = field_type(df, column)
    if dt is None or not is_numeric_type(dt):
        return df
    s = profile_numeric(df, [column])[0]
    if s.n == 0 or not s.std:
        return df
    return _replace(df, column, _clip(column, dt, s.mean - 3 * s.std, s.mean + 3 * s.std))


def finalize_nulls(df: DataFrame) -> DataFrame:
    """No infinities, numeric or text gaps remain.

    Infinities become NULL; numeric gaps take the median of the finite values
    (0 when there are none) and become double; text gaps become ``""``.
    Timestamps and other types keep their NULLs.
    """
    numeric = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    stats = {s.name: s for s in profile_numeric(df, numeric, quantiles=(0.5,))}
    out = []
    for f in df.schema.fields:
        if f.name in stats:
            m = stats[f.name].median
            out.append(F.coalesce(finite(f.name, f.dataType), F.lit(0.0 if m is None else float(m))).alias(f.name))
        elif is_text_type(f.dataType):
            out.append(F.coalesce(col(f.name), F.lit("")).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


@dataclass(frozen=True)
class Action:
    action: str
    column: str
    strategy: str | None = None


def _as_actions(actions) -> list[Action]:
    out = []
    for a in actions:
        if isinstance(a, Action):
            out.append(a)
        elif isinstance(a, dict):
            out.append(Action(a.get("action"), a.get("column", a.get("column_name")), a.get("strategy")))
        else:
            out.append(Action(a["action"], a["column_name"], a["strategy"] if "strategy" in a else None))
    return out


def apply_action(df: DataFrame, a: Action) -> DataFrame:
    """One action; unknown actions and unknown columns are skipped."""
    if a.action == "drop_column":
        return drop_column(df, a.column)
    if a.action == "fill_missing":
        return fill_missing(df, a.column, a.strategy)
    if a.action == "log_transform":
        return log_transform(df, a.column)
    if a.action == "cap_outliers":
        return cap_outliers(df, a.column)
    return df


def waves(actions: list[Action]) -> list[list[Action]]:
    """Split a repair list into runs of consecutive actions on distinct columns.

    An action's statistics depend only on its own column, so the actions of
    one run can share a single statistics pass over the table the previous
    run left, with the same result as applying them one by one.
    """
    out: list[list[Action]] = []
    current: list[Action] = []
    seen: set[str] = set()
    for a in actions:
        if a.column in seen:
            out.append(current)
            current, seen = [], set()
        current.append(a)
        seen.add(a.column)
    if current:
        out.append(current)
    return out


def apply_wave(df: DataFrame, wave: list[Action]) -> DataFrame:
    """Apply actions on distinct columns with one shared statistics pass."""
    types = {f.name: f.dataType for f in df.schema.fields}
    quantiles: dict[str, tuple[float, ...]] = {}
    needed: list[str] = []
    raw_min = False
    for a in wave:
        dt = types.get(a.column)
        if dt is None:
            continue
        if a.action == "fill_missing":
            strategy = a.strategy or "median"
            if strategy not in STRATEGIES:
                raise RepairError(f"unknown fill strategy {strategy!r}; use 'median' or 'mean'")
            if not is_numeric_type(dt):
                raise RepairError(f"cannot fill text column {a.column!r} with a {strategy}")
            needed.append(a.column)
            if strategy == "median":
                quantiles[a.column] = (0.5,)
        elif a.action in ("log_transform", "cap_outliers") and is_numeric_type(dt):
            needed.append(a.column)
            if a.action == "cap_outliers":
                quantiles[a.column] = (0.25, 0.75)
            else:
                raw_min = True
    order = [f.name for f in df.schema.fields if f.name in set(needed)]
    stats = {s.name: s for s in profile_numeric(df, order, quantiles=quantiles, raw_min=raw_min)} if order else {}
    replace: dict[str, object] = {}
    dropped: set[str] = set()
    for a in wave:
        dt = types.get(a.column)
        if dt is None:
            continue
        if a.action == "drop_column":
            dropped.add(a.column)
        elif a.action == "fill_missing":
            st = stats[a.column]
            value = st.median if (a.strategy or "median") == "median" else st.mean
            replace[a.column] = fill_expr(a.column, dt, value)
        elif a.action == "log_transform" and a.column in stats:
            low = stats[a.column].raw_min
            if low is None or low >= 0:
                replace[a.column] = F.log1p(col(a.column).cast("double")).alias(a.column)
        elif a.action == "cap_outliers" and a.column in stats:
            bounds = _bounds(stats[a.column])
            if bounds is not None:
                replace[a.column] = _clip(a.column, dt, *bounds).alias(a.column)
    if not replace and not dropped:
        return df
    return df.select(*[replace.get(f.name, col(f.name)) for f in df.schema.fields if f.name not in dropped])


def apply_recommendations(df: DataFrame, actions, finalize: bool = True) -> DataFrame:
    """Apply actions in order, each on the previous result, then :func:`finalize_nulls`.

    Consecutive actions on distinct columns share one statistics pass
    (:func:`waves`); the stored table is refreshed every ``CHAIN_LIMIT`` runs.
    """
    actions = _as_actions(actions)
    for i, wave in enumerate(waves(actions), start=1):
        df = apply_wave(df, wave)
        if i % CHAIN_LIMIT == 0:
            df = materialize(df)
    return finalize_nulls(df) if finalize else df


def request_actions(requests: DataFrame, request_id: int) -> list[Action]:
    """The actions of one repair request in ``seq`` order (a short, bounded list)."""
    rows = (
        requests.where(F.col("request_id") == F.lit(request_id))
        .select("seq", "action", "column_name", "strategy")
        .orderBy("seq")
        .collect()
    )
    return [Action(r["action"], r["column_name"], r["strategy"]) for r in rows]


def validate_repair_list(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Tell per requested action whether it would be applied, skipped or rejected.

    Requests are checked against ``table``'s columns as their earlier actions
    leave them: a column dropped by an earlier ``drop_column`` no longer exists.
    Only the schema of ``table`` is read.
    """
    spark = requests.sparkSession
    schema = spark.createDataFrame(
        [(f.name, is_numeric_type(f.dataType)) for f in table.schema.fields],
        "column_name string, is_numeric boolean",
    )
    earlier = Window.partitionBy("request_id", "column_name").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    dropped_before = F.coalesce(F.max((F.col("action") == "drop_column").cast("int")).over(earlier), F.lit(0)) == 1
    r = requests.join(F.broadcast(schema), "column_name", "left").withColumn("dropped_before", dropped_before)
    exists = F.col("is_numeric").isNotNull() & ~F.col("dropped_before")
    action, strategy = F.col("action"), F.col("strategy")
    status = (
        F.when(~exists, "skipped_unknown_column")
        .when(~action.isin(*ACTIONS), "skipped_unknown_action")
        .when((action == "fill_missing") & strategy.isNotNull() & ~strategy.isin(*STRATEGIES), "error_strategy")
        .when((action == "fill_missing") & ~F.col("is_numeric"), "error_not_numeric")
        .when(action.isin("log_transform", "cap_outliers") & ~F.col("is_numeric"), "skipped_not_numeric")
        .otherwise("applied")
    )
    return r.select("request_id", "seq", "action", "column_name", status.alias("status"))


@dataclass
class HealingResult:
    rounds: DataFrame
    table: DataFrame


def repair_until_healthy(
    df: DataFrame,
    max_rounds: int = 5,
    healthy_score: float = 80.0,
    thresholds: Thresholds = DEFAULT,
) -> HealingResult:
    """Score, apply the suggested repairs, rescore; stop when healthy or out of rounds.

    A repaired round stops the loop when its score reaches ``healthy_score``,
    it has no suggestions, none of its top issues is critical, or
    ``max_rounds`` repairs have been applied. Each round's table is stored
    before the next round reads it.
    """
    from tabprobe.operators.quality import analyze

    spark = df.sparkSession
    rows = []
    current = df
    for rnd in range(max_rounds + 1):
        v = analyze(current, thresholds).summary()
        score = v["score"] if v["rows"] > 0 else None
        recs = v["recs"]
        critical = sum(1 for t in v["top"] if t["severity"] == "critical")
        if rnd == 0:
            stop = not recs or max_rounds == 0
        else:
            stop = (
                score is None
                or score >= healthy_score
                or not recs
                or critical == 0
                or rnd >= max_rounds
            )
        rows.append((rnd, score, critical, len(recs), stop))
        if stop:
            break
        actions = [Action(r["action"], r["column_name"]) for r in recs]
        current = materialize(apply_recommendations(current, actions))
    schema = "round int, score double, critical_top_issues int, recommendations int, stop boolean"
    return HealingResult(spark.createDataFrame(rows, schema), current)

