"""Propagate register revisions to the accident and party fact tables.

Inserting or deleting a first party shifts the id of every later accident, so the fact tables are rewritten, together
with a map from old ids to new ones for consumers that still reference the old ids.
"""

from pyspark.sql import DataFrame

from roadrisk.functions.measures import build_aggregates
from roadrisk.register.cleaning import assign_accident_id
from roadrisk.register.revisions import StoredRegister
from roadrisk.register.warehouse import Warehouse
from roadrisk.schema import PARTY_FIELD_NAMES
from roadrisk.sources.scratch import ObservedCheckpoint, measure

ID_MAP_TABLE = "id_map"


def propagate_revisions(register: StoredRegister, warehouse: Warehouse) -> DataFrame:
    """Update the tables built from a register to its latest revision, and return the stored id map.

    The tables and map are replaced atomically. If no record has changed since the last run, neither is rewritten.
    """
    version = register.version
    changed_positions = measure(
        find_changed_positions(*register.changed_since(warehouse.register_version))
    )
    if changed_positions.size or ID_MAP_TABLE not in warehouse.table_names:
        records = register.records(version)
        old_ids = warehouse.table("parties").selectExpr(
            "source_pos AS row_pos", "accident_id"
        )
        new_ids = assign_accident_id(records.select("row_pos", "party_seq"))
        warehouse.restate(
            records,
            version,
            **{ID_MAP_TABLE: id_map(old_ids, new_ids, changed_positions)},
        )
    return warehouse.table(ID_MAP_TABLE)


def find_changed_positions(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Return each ``row_pos`` whose record was inserted, deleted, or changed in at least one field."""
    record = f"struct({', '.join(PARTY_FIELD_NAMES)})"
    old_df = removed.selectExpr("row_pos", f"{record} AS old")
    new_df = added.selectExpr("row_pos", f"{record} AS new")
    return (
        old_df.join(new_df, "row_pos", "full")
        .where("NOT old <=> new")
        .selectExpr("row_pos", "true AS is_changed")
    )


def id_map(
    old_ids: DataFrame, new_ids: DataFrame, changed_positions: ObservedCheckpoint
) -> DataFrame:
    """Return the ids, party counts and ``change_kind`` for each position that starts an accident in either version.

    Unchanged records keep their order, so two runs of them with the same start and length are identical.
    """

    def summarize_accidents(parties: DataFrame, side: str) -> DataFrame:
        flagged_df = parties.where("accident_id > 0").join(
            changed_positions.for_join(), "row_pos", "left"
        )
        agg_exprs = {
            "row_pos": "min(row_pos)",
            f"{side}_parties": "count(1)",
            f"{side}_changes": "count(is_changed)",
        }
        return (
            flagged_df.groupBy("accident_id")
            .agg(*build_aggregates(**agg_exprs))
            .withColumnRenamed("accident_id", f"{side}_id")
        )

    change_kind_expr = """
        CASE WHEN old_id IS NULL THEN 'added'
             WHEN new_id IS NULL THEN 'removed'
             WHEN old_changes + new_changes = 0 AND old_parties = new_parties THEN 'same'
             ELSE 'revised'
        END AS change_kind"""
    joined_df = summarize_accidents(old_ids, "old").join(
        summarize_accidents(new_ids, "new"), "row_pos", "full"
    )
    return joined_df.selectExpr(
        "row_pos", "old_id", "new_id", "old_parties", "new_parties", change_kind_expr
    )
