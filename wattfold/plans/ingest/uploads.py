"""Ingest precomputed grid rows uploaded as JSON by external systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numeric import finite
from wattfold.functions.temporal import parse_instant
from wattfold.operators.frames import with_computed_once
from wattfold.operators.ranking import first_per_key
from wattfold.plans.ingest.grid import GRID_COLUMNS
from wattfold.plans.ingest.history import open_store_with_history
from wattfold.session import execute_concurrently, truncate_lineage
from wattfold.settings import DEFAULT_REGION
from wattfold.sources.inputs import read_input
from wattfold.sources.json_text import with_json_object
from wattfold.sources.schemas import GRID
from wattfold.sources.store import Store

UPLOAD_ORDER = ("received_at", "upload_id")

_PAYLOAD_SCHEMA = "ts string, region variant, load_mw double, capacity_mw double, wind_mw double, solar_mw double"


def decode_uploads(
    uploads: DataFrame, default_region: str = DEFAULT_REGION
) -> DataFrame:
    """Parse uploads into typed grid columns and a rejection `reason`, which is null for valid rows.

    As with a SQL column default, `default_region` replaces an omitted region, not an explicit null.
    """
    payload = F.col("sent")
    region = payload["region"]
    fields = {
        "ts": parse_instant(payload["ts"]),
        "region": F.when(region.isNull(), default_region).otherwise(
            region.cast("string")
        ),
        **{
            name: finite(payload[name]) for name in GRID_COLUMNS if name not in GRID.key
        },
    }
    reason = F.when(F.col("is_malformed"), "malformed")
    for name in GRID.required:
        reason = reason.when(F.isnull(name), f"missing_{name}")
    parsed = with_json_object(uploads, "payload", _PAYLOAD_SCHEMA, "sent")
    typed = with_computed_once(parsed, is_malformed=payload.isNull(), **fields)
    return typed.select(*uploads.columns, *fields, reason.alias("reason"))


def ingest_grid_uploads(store: Store, uploads: DataFrame) -> DataFrame:
    """Insert valid uploads with new keys and return each upload's `outcome`.

    The outcome is `rejected`, `inserted` or `skipped`. An upload is skipped if its key already
    exists in the table or in an earlier valid upload.
    """
    decoded = truncate_lineage(decode_uploads(uploads))
    is_valid = F.isnull("reason")
    valid_uploads = decoded.filter(is_valid).select(*GRID_COLUMNS, *UPLOAD_ORDER)
    timestamped = valid_uploads.withColumn("ingested_at", F.current_timestamp())
    rejected = decoded.filter(~is_valid).select(*uploads.columns, "reason")
    inserted, _ = execute_concurrently(
        store.spark,
        lambda: store.raw(GRID).insert_if_absent(timestamped, GRID.key, UPLOAD_ORDER),
        lambda: store.set_aside("grid_uploads", rejected, ["upload_id"]),
    )

    inserted_ids = (
        first_per_key(
            valid_uploads.select(*GRID.key, *UPLOAD_ORDER), GRID.key, UPLOAD_ORDER
        )
        .join(inserted, GRID.key, "left_semi")
        .select("upload_id", F.lit(True).alias("won"))
    )
    outcome = (
        F.when(~is_valid, "rejected")
        .when(F.col("won"), "inserted")
        .otherwise("skipped")
    )
    return decoded.join(inserted_ids, "upload_id", "left").select(
        "upload_id",
        *(F.when(is_valid, F.col(name)).alias(name) for name in GRID_COLUMNS),
        outcome.alias("outcome"),
    )


def run_ingest_grid_uploads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the landed uploads and return the outcome of each."""
    store = open_store_with_history(spark, data_dir, store_dir, GRID)
    return ingest_grid_uploads(store, read_input(spark, data_dir, "grid_uploads"))
