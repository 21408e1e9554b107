"""ERP jobs: clean products, locations and the stock ledger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.changes import merge_snapshot
from ledgerflow.plans import erp
from ledgerflow.session import new_work_dir
from ledgerflow.sources.landing import compare_schemas, drop_columns, evolve, stage_snapshot
from ledgerflow.sources.schemas import REQUIRED_COLUMNS, newly_null
from ledgerflow.sources.snapshot_load import Snapshot, load_snapshots
from ledgerflow.sources.tables import Tables, record_table
from ledgerflow.sources.versions import read_latest, write_new_version

# Time the ERP snapshot load is taken to run.
LOAD_NOW = "2027-01-01 00:00:00"


def erp_products_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean product variants (live, retired company removed, localised name, main-company cost)."""
    return erp.products_clean(Tables(spark, tables_dir).erp_products)


def stock_locations_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stock locations with usage and the main-warehouse flag."""
    return erp.locations_flagged(Tables(spark, tables_dir).erp_locations)


def stock_move_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed two-leg stock ledger with classified movement types."""
    t = Tables(spark, tables_dir)
    return erp.stock_move_legs(t.erp_stock_moves, t.erp_locations)


def stock_on_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-hand quantity per product and internal location from done legs."""
    t = Tables(spark, tables_dir)
    return erp.stock_on_hand(erp.stock_move_legs(t.erp_stock_moves, t.erp_locations), t.erp_locations)


def stock_flow_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly inbound/outbound quantity and value per product and movement type."""
    t = Tables(spark, tables_dir)
    return erp.stock_flow_by_month(erp.stock_move_legs(t.erp_stock_moves, t.erp_locations))


# Merge times of the two snapshots of the snapshot-merge job, and the move dates that split them.
FIRST_MERGE_AT, SECOND_MERGE_AT = "2026-01-01 00:00:00", "2027-01-01 00:00:00"
FIRST_SNAPSHOT_BEFORE, SECOND_SNAPSHOT_FROM = "2026-01-01", "2025-07-01"


def erp_move_snapshot_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Two full-snapshot merges of the deduplicated moves into a tombstoning mirror.

    The first snapshot holds moves dated before 2026, merged at 2026-01-01 into an empty mirror;
    the second holds moves dated from 2025-07 on, merged at 2027-01-01. Keys missing from the
    second are tombstoned. Each merge is written as a new mirror version.
    """
    root = f"{state_dir or new_work_dir(spark, 'move-merge')}/mirror"
    moves = erp.dedupe_moves(Tables(spark, tables_dir).erp_stock_moves)
    first = moves.filter(F.col("date") < F.lit(FIRST_SNAPSHOT_BEFORE).cast("timestamp"))
    second = moves.filter(F.col("date") >= F.lit(SECOND_SNAPSHOT_FROM).cast("timestamp"))
    for snapshot, at in ((first, FIRST_MERGE_AT), (second, SECOND_MERGE_AT)):
        merged = merge_snapshot(read_latest(spark, root), snapshot, ["stock_move_id"], ["state", "write_date"], at)
        write_new_version(merged, root)
    return read_latest(spark, root).select("stock_move_id", "state", "write_date", "first_loaded_at", "deleted_at")


def erp_move_mirror_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Whole ERP snapshot job for stock moves.

    Stages the export (replacing the previous staging copy) without denylisted columns, checks
    its schema against the mirror (new columns are added as NULL; a type or mode change rejects
    this table), deduplicates staging by move id, and promotes it into the mirror as a new
    version: present keys take the staged row (its tombstone as ``deleted_at``), absent live keys
    are tombstoned. A per-table report is written; any failure fails the run.
    """
    state = state_dir or new_work_dir(spark, "move-load")
    table = "erp_stock_moves"
    report = []
    try:
        staged = stage_snapshot(drop_columns(Tables(spark, tables_dir).erp_stock_moves, table),
                                f"{state}/staging/{table}")
        current = read_latest(spark, f"{state}/mirror/{table}")
        values = [c for c in staged.columns if c not in ("stock_move_id", "_dlt_deleted_at")]
        if current is not None:
            held = current.drop("first_loaded_at", "deleted_at")
            check = compare_schemas(table, held.schema, staged.drop("_dlt_deleted_at").schema)
            drifted = check.drifted + newly_null(held, staged, REQUIRED_COLUMNS[table])
            if drifted:
                raise ValueError(f"{table}: type or mode drift in {drifted}")
            current = evolve(current, staged.drop("_dlt_deleted_at"))
            staged = evolve(staged, held)
            values += [c for c in held.columns if c not in ("stock_move_id", *values)]
        deduped = erp.dedupe_moves(staged)
        merged = merge_snapshot(current, deduped, ["stock_move_id"], values, LOAD_NOW, tombstone="_dlt_deleted_at")
        path = write_new_version(merged, f"{state}/mirror/{table}")
        report.append((table, "success", None))
    except Exception as exc:
        report.append((table, "failed", str(exc)))
        raise
    finally:
        spark.createDataFrame(report, "table string, status string, error string") \
             .write.mode("append").parquet(f"{state}/load_report")
    return spark.read.parquet(path).select(*erp.MOVE_COLUMNS, "deleted_at")


# Exports that land as tables of their own; all others land together in ``erp_records``.
SNAPSHOT_TABLES = ("erp_stock_moves", "erp_products", "erp_boms", "erp_bom_lines", "erp_supplier_prices", "erp_locations", "erp_sale_orders")
# The two daily loads: the first holds what was written before its day, the second what is live on its own.
FIRST_LOAD_AT, SECOND_LOAD_AT = "2026-07-01 00:00:00", LOAD_NOW


def erp_exports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every exported ERP table by name."""
    t = Tables(spark, tables_dir)
    folded = [f.name for f in t.erp_records.schema.fields if isinstance(f.dataType, T.StructType)]
    return {name: getattr(t, name) for name in SNAPSHOT_TABLES} | {name: record_table(spark, tables_dir, "erp_records", name) for name in folded}


def erp_snapshot_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Whole daily ERP load, two days running; reports what the second did to each table's mirror.

    The first snapshot holds the rows written before 2026-07-01, deleted ones included, and fills empty
    mirrors. The second holds the rows that are live now, so keys deleted since get a deletion time.
    """
    state, exports = state_dir or new_work_dir(spark, "erp-load"), erp_exports(spark, tables_dir)

    def snapshots(keep) -> dict[str, Snapshot]:
        return {name: Snapshot(keep(rows), rows.columns[0], REQUIRED_COLUMNS.get(name, ())) for name, rows in exports.items()}

    def written_before(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("write_date") < F.lit(FIRST_LOAD_AT).cast("timestamp")) if "write_date" in rows.columns else rows

    def live_now(rows: DataFrame) -> DataFrame:
        return erp.live(rows) if "_dlt_deleted_at" in rows.columns else rows

    load_snapshots(spark, snapshots(written_before), state, FIRST_LOAD_AT)
    report = load_snapshots(spark, snapshots(live_now), state, SECOND_LOAD_AT)
    return report.select("table_name", "staged_rows", "inserted", "updated", "tombstoned", "mirror_rows")
