"""The cart rules: last checkout, abandoned events, flags, resets and totals.

A cart is (landing_date, user_id) with ``scope="day"``, or the user alone with
``scope="all"``. Events of a user with no successful checkout in the cart, or
strictly after the last one, are abandoned. Within a cart line
(cart, product_id), the latest update or remove sets the line's quantity and
only adds strictly after it add to it.

Plans avoid windows partitioned by cart: one account can hold a large share
of a day's events. Per-key state is computed by partial aggregation and joined
back with :func:`cartlens.operators.skew.salted_join`.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.predicates import (
    CART_TYPES,
    epoch_micros,
    is_add,
    is_cart_event,
    is_reset,
    is_successful_checkout,
)
from cartlens.operators.skew import DEFAULT_POLICY, SALT, SALTS, SkewPolicy, dealt_out, hot_keys, salted_join, total_rows
from cartlens.schemas import TOTAL_MONEY
from cartlens.sources.workspace import checkpoint_root

# Columns whose hash spreads a hot key's rows over salts: a row's identity.
ROW_ID = ["source_file", "line_no"]
_TYPE_FLAG = {t: "_abandoned_" + t.replace("-", "_") for t in CART_TYPES}


def cart_keys(scope: str = "day") -> list[str]:
    if scope == "day":
        return ["landing_date", "user_id"]
    if scope == "all":
        return ["user_id"]
    raise ValueError(f"scope must be 'day' or 'all', not {scope!r}")


def _status_ok(include_failed: bool) -> Column:
    return F.lit(True) if include_failed else F.coalesce(F.col("status") == "success", F.lit(False))


def cart_summary(events: DataFrame, scope: str = "day", include_failed: bool = True) -> DataFrame:
    """One row per cart of a non-null user, from a single partial aggregation.

    Columns: the cart key, ``rows`` (all events), ``last_checkout`` (latest
    successful checkout, null if none), ``last_cart_event`` (latest cart-row
    time), ``successful_checkouts`` (count), ``has_cart_events``,
    ``has_abandoned`` and, per cart type, whether the cart holds an abandoned
    row of that type. A type has an abandoned row when the cart has no
    successful checkout and a row of the type, or the type's latest
    timestamp is after the checkout.
    """
    k = cart_keys(scope)
    ts = F.col("timestamp")
    counted = _status_ok(include_failed)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(is_successful_checkout(), ts)).alias("last_checkout"),
        F.count_if(is_cart_event()).alias("_cart_rows"),
        F.max(F.when(is_cart_event(), ts)).alias("last_cart_event"),
        F.count_if(is_successful_checkout()).alias("successful_checkouts"),
    ]
    for t in CART_TYPES:
        of_type = F.coalesce(F.col("activity_type") == t, F.lit(False)) & counted
        aggs.append(F.count_if(of_type).alias("_n" + _TYPE_FLAG[t]))
        aggs.append(F.max(F.when(of_type, ts)).alias("_last" + _TYPE_FLAG[t]))
    agg = events.where(F.col("user_id").isNotNull()).groupBy(*k).agg(*aggs)
    last = F.col("last_checkout")
    flags = {
        name: F.coalesce(
            (F.col("_n" + name) > 0) & (last.isNull() | (F.col("_last" + name) > last)), F.lit(False)
        )
        for name in _TYPE_FLAG.values()
    }
    out = agg.select(
        *k,
        "rows",
        "last_checkout",
        "last_cart_event",
        "successful_checkouts",
        (F.col("_cart_rows") > 0).alias("has_cart_events"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    return out.withColumn("has_abandoned", F.greatest(*[F.col(n) for n in _TYPE_FLAG.values()]))


def stored_cart_summary(events: DataFrame, scope: str = "day", include_failed: bool = True) -> DataFrame:
    """The cart summary as a checkpoint, for jobs that need it more than once."""
    checkpoint_root(events.sparkSession)
    return cart_summary(events, scope, include_failed).checkpoint()


def last_successful_checkout(events: DataFrame, scope: str = "day") -> DataFrame:
    """Per cart with a successful checkout of non-null time: its latest time."""
    k = cart_keys(scope)
    return (
        events.where(is_successful_checkout() & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(*k)
        .agg(F.max("timestamp").alias("last_checkout"))
    )


def flag_cart_rows(
    events: DataFrame,
    scope: str = "day",
    include_failed: bool = True,
    policy: SkewPolicy = DEFAULT_POLICY,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Every cart row with ``abandoned`` and ``type_has_abandoned`` flags and ``last_checkout``.

    Rows of a null user belong to no cart: they have no checkout, so they are
    always abandoned. With ``include_failed=False`` failed cart changes are
    left out (the checkout time is unchanged). The column ``_salts`` carries
    how many salts the row's cart was split into (null for an ordinary cart);
    the line operators reuse it, so a heavy cart stays spread out.
    ``summary`` is the :func:`stored_cart_summary` of the events, if there is one.
    """
    k = cart_keys(scope)
    if summary is None:
        summary = stored_cart_summary(events, scope, include_failed)
    cart = events.where(is_cart_event() & _status_ok(include_failed))
    lookup = summary.select(*k, "last_checkout", *_TYPE_FLAG.values())
    hot = hot_keys(summary, k, "rows", policy)
    count = total_rows(summary, "rows")
    flagged = salted_join(cart, lookup, k, "left", hot, ROW_ID, keep_salts=True, count=count, policy=policy)
    last = F.col("last_checkout")
    type_flag = F.lit(False)
    for t, name in _TYPE_FLAG.items():
        type_flag = F.when(F.col("activity_type") == t, F.col(name)).otherwise(type_flag)
    no_cart = F.col("user_id").isNull()
    return flagged.select(
        *cart.columns,
        "last_checkout",
        F.coalesce(last.isNull() | (F.col("timestamp") > last), F.lit(False)).alias("abandoned"),
        (no_cart | type_flag).alias("type_has_abandoned"),
        F.col(SALTS),
    )


def abandoned_rows(
    events: DataFrame,
    scope: str = "day",
    include_failed: bool = True,
    policy: SkewPolicy = DEFAULT_POLICY,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Abandoned cart rows with the cart's salt count, for the line operators."""
    flags = flag_cart_rows(events, scope, include_failed, policy, summary)
    return flags.where("abandoned").select(*events.columns, SALTS)


def is_flagged() -> Column:
    """Whether a row of :func:`flag_cart_rows` survives the lossy merge, see :func:`flag_cart_events`."""
    return F.col("abandoned") | ~F.col("type_has_abandoned")


def flagged_rows(
    events: DataFrame,
    lossless: bool = False,
    scope: str = "day",
    policy: SkewPolicy = DEFAULT_POLICY,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Flagged cart rows with the cart's salt count, for the line operators."""
    flags = flag_cart_rows(events, scope, True, policy, summary)
    if not lossless:
        flags = flags.where(is_flagged())
    return flags.select(*events.columns, "abandoned", SALTS)


def abandoned_events(
    events: DataFrame,
    scope: str = "day",
    include_failed: bool = True,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Cart events after the cart's last successful checkout (all, if none), columns unchanged."""
    return abandoned_rows(events, scope, include_failed, policy).drop(SALTS)


def flag_cart_events(
    events: DataFrame,
    lossless: bool = False,
    scope: str = "day",
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Cart events with an ``abandoned`` flag.

    The default merge keeps abandoned rows plus the other cart rows whose
    (cart, activity_type) has no abandoned row, so a purchased row disappears
    when its cart left a row of the same type abandoned. ``lossless=True``
    keeps every cart row.
    """
    return flagged_rows(events, lossless, scope, policy).drop(SALTS)


def _reset(payload: Sequence[str]) -> Column:
    """What orders resets, the latest first (greatest time, then smallest source_file, line_no), and ``payload``."""
    return F.struct(
        (-epoch_micros("timestamp")).alias("_order"),
        *[F.col(c) for c in ROW_ID],
        *[F.col(c) for c in payload if c not in ROW_ID],
    )


def _line_state(rows: DataFrame, line: list[str], payload: Sequence[str]) -> DataFrame:
    """Per line with a timed reset: the latest one."""
    aggs = [F.max("_n").alias("_n")] if "_n" in rows.columns else []
    return rows.where(is_reset() & F.col("timestamp").isNotNull()).groupBy(*line).agg(F.min(_reset(payload)).alias("reset"), *aggs)


def _joined_lines(
    rows: DataFrame,
    keys: list[str],
    payload: Sequence[str],
    stored: bool = False,
    count: int = 0,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> tuple[list[str], list[str], DataFrame]:
    """The rows of each line joined to the line's latest reset, flagged ``_after`` and ``_is_reset``.

    ``_after``: an add strictly after the reset, or any row of a line without
    one. ``_is_reset``: a copy of the latest reset row itself. The needed
    columns of the rows are checkpointed once to the session's checkpoint
    folder, unless the rows are ``stored`` already: the reset aggregate and the join both read that copy, so the
    upstream scan and cart join run once, and the lineage is cut, so a lost
    executor does not send the job back to the scan. A line of a heavy cart
    (``_salts`` set by :func:`flag_cart_rows`) is spread over its cart's
    salts, and its reset row is replicated to each salt. Only lines with a
    reset are looked up. The stored rows are counted, and many are dealt out to
    more tasks. The join output is partitioned by (line, salt), which later
    per-line steps reuse.

    Rows without salts have each line in one task anyway, so they are shuffled
    once, by line, and see its latest reset there; ``count`` is about their number.
    Returns the line keys, the columns that the output is partitioned by, and the output.
    """
    line = keys + ["product_id"]
    payload = [c for c in payload if c not in line]
    needed = list(dict.fromkeys(line + ROW_ID + ["timestamp", "activity_type"] + payload))
    if SALTS not in rows.columns:
        timed_reset = F.when(is_reset() & F.col("timestamp").isNotNull(), _reset(["timestamp"]))
        whole = dealt_out(rows.dropna(subset=line).select(*needed), count, line, policy)
        latest = whole.withColumn("_reset", F.min(timed_reset).over(Window.partitionBy(*line)))
        fields = {"_reset_time": "timestamp", "_reset_file": "source_file", "_reset_line": "line_no"}
        return line, line, _after_reset(latest.withColumns({name: F.col("_reset")[c] for name, c in fields.items()}), needed)
    salts = F.coalesce(F.col(SALTS), F.lit(1))
    in_line = rows.dropna(subset=line).select(
        *needed,
        salts.alias("_n"),
        F.pmod(F.xxhash64(*[F.col(c) for c in ROW_ID]), salts).cast("int").alias(SALT),
    )
    if not stored:
        checkpoint_root(rows.sparkSession)
        in_line = in_line.checkpoint(eager=True)
    state = _line_state(in_line, line, ["timestamp"])
    spread = state.select(
        *line,
        F.col("reset.timestamp").alias("_reset_time"),
        F.col("reset.source_file").alias("_reset_file"),
        F.col("reset.line_no").alias("_reset_line"),
        F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias(SALT),
    )
    placed_by = [*line, SALT]
    dealt = dealt_out(in_line, in_line.count(), placed_by, policy)
    return line, placed_by, _after_reset(dealt.join(spread, placed_by, "left"), [*needed, SALT])


def _after_reset(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of rows that know their line's latest reset, with ``_after`` and ``_is_reset``."""
    reset_time = F.col("_reset_time")
    return rows.select(
        *columns,
        (reset_time.isNull() | (is_add() & F.coalesce(F.col("timestamp") > reset_time, F.lit(False)))).alias("_after"),
        F.coalesce(
            (F.col("source_file") == F.col("_reset_file")) & (F.col("line_no") == F.col("_reset_line")), F.lit(False)
        ).alias("_is_reset"),
    )


def _counting(rows: DataFrame, keys: list[str], payload: Sequence[str], policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Counting rows of each line: the latest reset once, plus adds strictly after it; all rows without a reset.

    Copies of the reset row share their salt, so they are numbered within
    (line, salt, source_file, line_no) - keys the join's partitioning already
    satisfies - and only the first is kept. Returns the line keys plus ``payload``.
    """
    line, placed_by, joined = _joined_lines(rows, keys, payload, policy=policy)
    payload = [c for c in payload if c not in line]
    copy = F.row_number().over(Window.partitionBy(*placed_by, *ROW_ID).orderBy("timestamp"))
    return (
        joined.withColumn("_copy", F.when(F.col("_is_reset"), copy))
        .where(F.col("_after") | (F.col("_is_reset") & (F.col("_copy") == 1)))
        .select(*line, *payload)
    )


def _line_sums(rows: DataFrame, keys: list[str], value_mode: str, stored: bool = False, count: int = 0) -> DataFrame:
    """Per (line, salt): quantity and value of the adds after the reset, and of the reset itself, and their number.

    The reset's copies are identical, so ``max`` takes its values once. The
    grouping matches the join's partitioning, so it needs no shuffle.
    """
    _, placed_by, joined = _joined_lines(rows, keys, ["quantity", "cart_price"], stored, count)
    value = _value(value_mode)
    after, reset = F.col("_after"), F.col("_is_reset")
    return joined.groupBy(*placed_by).agg(
        F.sum(F.when(after, F.col("quantity"))).alias("_qa"),
        F.sum(F.when(after, value)).alias("_va"),
        F.max(F.when(reset, F.col("quantity"))).alias("_qr"),
        F.max(F.when(reset, value)).alias("_vr"),
        F.bool_or(reset).alias("_reset"),
        (F.count_if(after) + F.bool_or(reset).cast("bigint")).alias("_open"),
    )


def _totals(sums: DataFrame, keys: list[str], quantity_name: str, value_name: str, *more: Column) -> DataFrame:
    zero = F.lit(0)
    return sums.groupBy(*keys).agg(
        (F.coalesce(F.sum("_qa"), zero) + F.coalesce(F.sum("_qr"), zero)).cast("bigint").alias(quantity_name),
        (F.coalesce(F.sum("_va"), zero) + F.coalesce(F.sum("_vr"), zero)).cast(TOTAL_MONEY).alias(value_name),
        *more,
    )


def latest_cart_reset(rows: DataFrame, scope: str = "day") -> DataFrame:
    """Per line of ``rows``, the latest update or remove: its time, action and quantity."""
    line = cart_keys(scope) + ["product_id"]
    in_line = rows.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    state = _line_state(in_line, line, ["timestamp", "activity_type", "quantity"])
    return state.select(
        *line,
        F.col("reset.timestamp").alias("reset_time"),
        F.col("reset.activity_type").alias("reset_action"),
        F.col("reset.quantity").alias("reset_quantity"),
    )


def open_cart_lines(rows: DataFrame, scope: str = "day", policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """The rows that still count for each line, with all columns of ``rows``."""
    keys = cart_keys(scope)
    columns = [c for c in rows.columns if c != SALTS]
    return _counting(rows, keys, columns, policy).select(*columns)


def _value(value_mode: str) -> Column:
    if value_mode == "unit_price_sum":
        return F.col("cart_price")
    if value_mode == "line_value":
        return F.col("quantity") * F.col("cart_price")
    raise ValueError(f"value_mode must be 'unit_price_sum' or 'line_value', not {value_mode!r}")


def line_totals(
    rows: DataFrame, keys: list[str], value_mode: str = "unit_price_sum", has_reset: str | None = None, count: int = 0
) -> DataFrame:
    """Quantity and value per line (``keys``, product_id) over its counting rows (nulls skipped, empty sums 0).

    ``has_reset`` names a further column that tells whether the line has an update or remove.
    ``count`` is about the number of rows; many are dealt out to more tasks.
    """
    more = [F.bool_or("_reset").alias(has_reset)] if has_reset else []
    return _totals(_line_sums(rows, keys, value_mode, count=count), keys + ["product_id"], "final_quantity", "product_cart_price", *more)


def product_totals(rows: DataFrame, scope: str = "day", value_mode: str = "unit_price_sum") -> DataFrame:
    """Quantity and value per line of each cart."""
    return line_totals(rows, cart_keys(scope), value_mode)


def cart_totals(
    rows: DataFrame, scope: str = "day", value_mode: str = "unit_price_sum", open_rows: bool = False, stored: bool = False
) -> DataFrame:
    """Quantity and value per cart over the counting rows of its lines.

    ``value_mode='unit_price_sum'`` adds unit prices, ignoring quantity;
    ``'line_value'`` adds quantity times unit price. Rows from
    :func:`abandoned_rows` or :func:`flagged_rows` carry their cart's salt
    count, which keeps a heavy cart's lines spread over several tasks.
    ``open_rows`` adds the number of counting rows; ``stored`` rows are not
    checkpointed again.
    """
    keys = cart_keys(scope)
    more = [F.sum("_open").alias("open_rows")] if open_rows else []
    return _totals(_line_sums(rows, keys, value_mode, stored), keys, "total_quantity", "total_cart_price", *more)
