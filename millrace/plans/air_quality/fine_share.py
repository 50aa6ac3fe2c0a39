"""The PM2.5/PM10 ratio, implemented as three user-defined ETL steps."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.operators.steps import apply_steps, arrow_step

_KEY_COLUMNS = ["location_id", "logical_date", "reading_time"]
_TRANSFORMED_SCHEMA = (
    "location_id bigint, logical_date date, reading_time timestamp_ntz, pm2_5 double, "
    "pm10 double, fine_share double"
)


def _extract(snapshots: DataFrame) -> DataFrame:
    is_valid = col("pm2_5").isNotNull() & (col("pm10") > 0)
    return snapshots.filter(is_valid).select(*_KEY_COLUMNS, "pm2_5", "pm10")


def _transform(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("fine_share", pc.divide(batch["pm2_5"], batch["pm10"]))


def _load(rows: DataFrame) -> DataFrame:
    return rows.select(*_KEY_COLUMNS, "fine_share")


def fine_particle_share(snapshots: DataFrame) -> DataFrame:
    """Compute ``pm2_5 / pm10`` for every snapshot row where the ratio is defined."""
    return apply_steps(
        snapshots, _extract, arrow_step(_transform, _TRANSFORMED_SCHEMA), _load
    )
