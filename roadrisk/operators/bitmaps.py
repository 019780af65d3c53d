"""Bitmap-based counting and membership tests on integer keys, with 64 keys packed into each lookup table row.

Packing is a map-side aggregation, so dense keys shuffle only 1/64 as many rows. The wide rows are then joined to the
lookup table with a regular join, which lets Spark push down later filters and projections; a window over the wide
rows would block both.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roadrisk.operators.running import with_running_aggregate
from roadrisk.sources.scratch import measure


def _word(key: str) -> str:
    return f"shiftright({key}, 6) AS _word"


def _bit_index(key: str) -> str:
    return f"int({key} & 63)"


def _pack_bitmaps(df: DataFrame, key: str, **conditions: str) -> DataFrame:
    """Return one row per non-empty 64-key word, with a bitmask of the keys that meet each condition."""
    masks = (
        expr(f"bit_or(IF({condition}, shiftleft(1L, {_bit_index(key)}), 0L)) AS {name}")
        for name, condition in conditions.items()
    )
    return df.groupBy(expr(_word(key))).agg(*masks)


def with_run_numbers(
    df: DataFrame,
    order_col: str,
    opens: str,
    run: str,
    place: str | None = None,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Split the rows into consecutive runs, each starting at a row that meets the condition ``opens``.

    The ``run`` column numbers the runs from 1, with 0 for rows before the first run. The optional ``place`` column
    numbers the rows within each run from 1. ``order_col`` must be a unique integer column; gaps of any size are
    allowed. The lookup table is built eagerly, in one pass over ``order_col`` and the condition's columns.

    To filter runs, pass the same rows with an ``is_chosen`` column as ``chosen``. Only runs whose first row has
    ``is_chosen`` set are kept.
    """
    masks = {"_opens": opens, "_rows": "true"} if place else {"_opens": opens}
    if chosen is None:
        packed = _pack_bitmaps(df, order_col, **masks)
    else:
        packed = _pack_bitmaps(
            chosen, order_col, **masks, _chosen=f"{opens} AND is_chosen"
        )
    bitmaps = measure(packed, span="max(_word) - min(_word)")
    # A table that is small enough to broadcast is also small enough for a single-partition window.
    index, span = (
        (bitmaps.rows.coalesce(1), 0)
        if bitmaps.is_small
        else (bitmaps.rows, bitmaps.figures["span"])
    )
    bit_counts = {f"{mask}_before": f"bit_count({mask})" for mask in masks}
    index = with_running_aggregate(index, "_word", "sum", span=span, **bit_counts)

    # Shifting a row's bit to the most significant position discards the bits of later rows.
    starts_prefix, rows_prefix = (
        f"shiftleft({mask}, 63 - {_bit_index(order_col)})"
        for mask in ("_opens", "_rows")
    )
    numbering_exprs = [
        f"coalesce(_opens_before, 0) + bit_count({starts_prefix}) AS {run}"
    ]
    if place:
        rows_before_last_run = f"coalesce(_rows_before, 0) + bit_count(_rows) - {_count_in_last_run('_rows', '_opens')}"
        index = with_running_aggregate(
            index,
            "_word",
            "max",
            span=span,
            _closed=f"IF(_opens = 0, NULL, {rows_before_last_run})",
        )
        carryover_count = f"IF({starts_prefix} = 0, coalesce(_rows_before, 0) - coalesce(_closed, 0), 0)"
        numbering_exprs.append(
            f"{carryover_count} + {_count_in_last_run(rows_prefix, starts_prefix)} AS {place}"
        )
    run_filter = "true"
    if chosen is not None:
        # Pack the word index with its last run's selection flag in the lowest bit, so a running max finds the latest flag.
        encoded_flag = f"IF(_opens = 0, NULL, 2 * _word + {_contains_last_run_start('_chosen', '_opens')})"
        index = with_running_aggregate(
            index, "_word", "max", span=span, _carried=encoded_flag
        )
        current_word_flag = _contains_last_run_start(
            f"shiftleft(_chosen, 63 - {_bit_index(order_col)})", starts_prefix
        )
        run_filter = f"IF({starts_prefix} = 0, _carried & 1, {current_word_flag}) = 1"
    indexed = df.selectExpr("*", _word(order_col)).join(
        bitmaps.for_join(index), "_word", "left"
    )
    return indexed.where(run_filter).selectExpr(*df.columns, *numbering_exprs)


def _contains_last_run_start(mask: str, starts_mask: str) -> str:
    """Return SQL that checks whether ``mask``, a subset of ``starts_mask``, includes the last run start.

    This holds when ``mask`` is greater than the remaining bits in an unsigned comparison.
    """
    remaining_bits = f"({mask} ^ {starts_mask})"
    return f"int({mask} < 0 OR {remaining_bits} >= 0 AND {mask} > {remaining_bits})"


def _count_in_last_run(rows_mask: str, starts_mask: str) -> str:
    """Return SQL that counts a word's rows from its last run start onward, or all its rows if no run starts in it."""
    return f"bit_count(shiftrightunsigned({rows_mask}, length(bin({starts_mask})) - 1))"


def bitmap_semi_join(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Semi-join on an integer key without shuffling ``df``, for up to tens of millions of dense member keys.

    The members' key range is also applied as a plain filter, so files outside it are skipped.
    """
    bitmaps = measure(
        _pack_bitmaps(members, key, _members="true"),
        low="min(_word) * 64",
        high="max(_word) * 64 + 63",
    )
    return (
        df.where(col(key).between(bitmaps.figures["low"], bitmaps.figures["high"]))
        .selectExpr("*", _word(key))
        .join(bitmaps.for_join(), "_word")
        .where(f"bit_get(_members, {_bit_index(key)}) = 1")
        .drop("_word", "_members")
    )
