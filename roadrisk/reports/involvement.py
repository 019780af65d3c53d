"""Accident involvement reports: age distributions, collision pairs and frequent cause and vehicle patterns."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from roadrisk import codes
from roadrisk.functions.classes import IS_FIRST_PARTY, IS_KNOWN_PERSON, fatal_flag
from roadrisk.functions.lookups import literal, lookup
from roadrisk.functions.measures import build_aggregates, percentage
from roadrisk.operators.itemsets import frequent_itemsets

_ITEMS_EXPR = "array('cause=' || cause_code_individual, 'vehicle=' || vehicle_category)"
_WEIGHT_COLUMNS = ("accidents", "fatal_accidents")


def approx_age_quantiles(parties: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate age quartiles of identified people by vehicle category and gender.

    The relative rank error is at most 1 / ``accuracy``.
    """
    return (
        parties.where(f"{IS_KNOWN_PERSON} AND age IS NOT NULL")
        .groupBy("vehicle_category", "gender_code")
        .agg(
            *build_aggregates(
                parties="count(1)",
                ages=f"approx_percentile(age, array(0.25, 0.5, 0.75), {accuracy:d})",
            )
        )
        .selectExpr(
            "* EXCEPT (ages)",
            "ages[0] AS age_p25",
            "ages[1] AS age_p50",
            "ages[2] AS age_p75",
        )
    )


def count_collision_pairs(cleaned: DataFrame) -> DataFrame:
    """Count accidents by the first party's vehicle category and each distinct category among the other parties.

    An accident with no other known category counts once, with a null ``other_category``. Each accident's categories
    are aggregated into a bitmask, so the aggregation state has a fixed size regardless of the number of parties.
    """
    masks = {
        category: 1 << index for index, category in enumerate(codes.ALL_CATEGORIES)
    }
    accidents = (
        _get_accident_parties(cleaned)
        .withColumn("bit", lookup("vehicle_category", masks, default=0))
        .groupBy("accident_id")
        .agg(
            *build_aggregates(
                first_bit=f"max(IF({IS_FIRST_PARTY}, bit, 0))",
                other_bits=f"bit_or(IF({IS_FIRST_PARTY}, 0, bit))",
                is_fatal="max(is_fatal)",
            )
        )
    )
    decode_sql = ", ".join(
        f"IF(other_bits & {mask} > 0, {literal(category)}, NULL)"
        for category, mask in masks.items()
    )
    return (
        accidents.groupBy("first_bit", "other_bits")
        .agg(*build_aggregates(accidents="count(1)", fatal_accidents="sum(is_fatal)"))
        .withColumn(
            "first_category",
            lookup("first_bit", {mask: category for category, mask in masks.items()}),
        )
        .selectExpr(
            "*", f"explode_outer(array_compact(array({decode_sql}))) AS other_category"
        )
        .groupBy("first_category", "other_category")
        .agg(
            *build_aggregates(
                accidents="sum(accidents)", fatal_accidents="sum(fatal_accidents)"
            )
        )
        .withColumn("fatal_pct", percentage("fatal_accidents", "accidents"))
    )


def mine_cause_vehicle_patterns(
    cleaned: DataFrame, min_accidents: int = 10, min_share: float = 0.005
) -> DataFrame:
    """Mine itemsets of causes and vehicle categories whose support meets both ``min_accidents`` and ``min_share``.

    Items that occur in too few party records cannot be in a frequent itemset and are pruned first. The number remaining
    is bounded by items per accident divided by ``min_share``, regardless of accident count or code cardinality.
    """
    share = Fraction(str(min_share))
    # Each (cause, vehicle) group explodes into two rows, one per item, so halve the sum to get the accident count.
    support_expr = f"((sum(accidents) OVER () DIV 2) * {share.numerator} + {share.denominator - 1}) DIV {share.denominator}"
    candidates = (
        cleaned.groupBy("cause_code_individual", "vehicle_category")
        .agg(
            *build_aggregates(
                parties="count(1)", accidents=f"count_if({IS_FIRST_PARTY})"
            )
        )
        .selectExpr("*", f"explode({_ITEMS_EXPR}) AS trait")
        .groupBy("trait")
        .agg(*build_aggregates(parties="sum(parties)", accidents="sum(accidents)"))
        .selectExpr("*", f"greatest({min_accidents:d}, {support_expr}) AS min_support")
        .where("trait IS NOT NULL AND parties >= min_support")
        .collect()
    )
    baskets = _build_baskets(cleaned, sorted(row.trait for row in candidates))
    itemsets = frequent_itemsets(
        baskets,
        _WEIGHT_COLUMNS,
        candidates[0].min_support if candidates else min_accidents,
    )
    return itemsets.selectExpr(
        "array_join(itemset, '|') AS pattern",
        "size(itemset) AS traits",
        *_WEIGHT_COLUMNS,
    )


def _build_baskets(cleaned: DataFrame, items: list[str]) -> DataFrame:
    """Return each distinct per-accident basket as a sorted ``items`` array with its accident counts.

    Baskets are encoded as bitmasks, 64 items per column, so Spark can aggregate them in fixed-size buffers.
    """
    item_array = f"CAST(array({', '.join(map(literal, items))}) AS array<string>)"
    bitmask_exprs = {
        f"word_{word_index}": f"bit_or(IF(shiftright(bit, 6) = {word_index}, shiftleft(1L, bit), 0L))"
        for word_index in range(len(items) // 64 + 1)
    }
    decode_sql = "".join(
        f", IF(bit_get(word_{bit // 64}, {bit % 64}) = 1, {literal(item)}, NULL)"
        for bit, item in enumerate(items)
    )
    return (
        _get_accident_parties(cleaned)
        .selectExpr("accident_id", "is_fatal", f"explode({_ITEMS_EXPR}) AS trait")
        .selectExpr("*", f"int(array_position({item_array}, trait)) - 1 AS bit")
        .groupBy("accident_id")
        .agg(*build_aggregates(is_fatal="max(is_fatal)", **bitmask_exprs))
        .groupBy(*bitmask_exprs)
        .agg(*build_aggregates(accidents="count(1)", fatal_accidents="sum(is_fatal)"))
        .selectExpr(
            f"split(nullif(concat_ws(','{decode_sql}), ''), ',') AS items",
            *_WEIGHT_COLUMNS,
        )
    )


def _get_accident_parties(cleaned: DataFrame) -> DataFrame:
    """Return the records that belong to an accident, setting ``is_fatal`` on the first party of each fatal one."""
    is_fatal = when(expr(IS_FIRST_PARTY), fatal_flag()).otherwise(0)
    return cleaned.where("accident_id > 0").withColumn("is_fatal", is_fatal)
