"""A parallel Kalman filter over each device's fixes that preserves state across time slices.

The state is written in homogeneous coordinates as (latitude, longitude, variance, 1). Each update
is then a multiplication by a 4 x 4 matrix, and a sequence of updates is the product of their
matrices. Each time slice of a device is reduced to one matrix, a prefix scan over those gives the
initial state of each slice, and the slices are then filtered in parallel.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, lead, lit, row_number, when

from waylake.functions.columns import all_not_null
from waylake.operators.ranges import union_by_name
from waylake.operators.series import SLICE
from waylake.records import events
from waylake.records.events import IDENTITY_COLUMNS, MAX_GAP_SECONDS, POSITION_COLUMNS
from waylake.session import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Measurement variance is in square metres, process variance in square metres per second.
MEASUREMENT_VARIANCE = 400.0
PROCESS_VARIANCE = 25.0


def smooth_positions(vehicle_events: DataFrame) -> DataFrame:
    """Apply the Kalman filter to each device's fixes, resetting the state after a long gap."""
    with_previous = events.with_recent_previous(
        events.fixes(vehicle_events), MAX_GAP_SECONDS
    )
    fixes = checkpoint(
        with_previous.drop("previous").withColumn(
            SLICE, events.device_timeline().slice_by
        )
    )
    transitions = fixes.select(
        *IDENTITY_COLUMNS, SLICE, _transition_matrix().alias("matrix")
    )
    slice_keys = ["device_id", SLICE]

    slice_products = _running_products(transitions.drop("event_id"), slice_keys).filter(
        "is_last"
    )
    # Propagate state to the next slice only: the filter resets after an empty slice.
    initial_states = _running_products(slice_products, ["device_id"]).withColumn(
        SLICE, col(SLICE) + 1
    )
    filtered = _running_products(
        union_by_name([transitions, initial_states]), slice_keys
    ).filter(all_not_null("event_id"))
    # The state is the last column of the product.
    state_indices = {"smooth_latitude": 3, "smooth_longitude": 7, "error_variance": 11}
    estimates = [
        col("matrix")[index].alias(name) for name, index in state_indices.items()
    ]
    return filtered.select(*IDENTITY_COLUMNS, *estimates)


def _transition_matrix() -> Column:
    """Build a fix's matrix in row-major order. A reset matrix is zero except in its last column."""

    def build_matrix(*rows: Sequence[Column | float]) -> Column:
        return array(*[lit(entry).cast("double") for row in rows for entry in row])

    measurement_var = MEASUREMENT_VARIANCE
    process_var = col("gap_seconds") * PROCESS_VARIANCE
    lat, lon = map(col, POSITION_COLUMNS)
    update = build_matrix(
        (measurement_var, 0, lat, lat * process_var),
        (0, measurement_var, lon, lon * process_var),
        (0, 0, measurement_var, process_var * measurement_var),
        (0, 0, 1, process_var + measurement_var),
    )
    reset = build_matrix(
        (0, 0, 0, lat), (0, 0, 0, lon), (0, 0, 0, measurement_var), (0, 0, 0, 1)
    )
    return when(all_not_null("gap_seconds"), update).otherwise(reset)


def _running_products(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Compute the cumulative product of ``matrix`` per key, and flag each key's last row."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = np.eye(4)[None]
        for batch in batches:
            matrices = batch["matrix"].flatten().to_numpy().reshape(-1, 4, 4)
            n_preceding = np.append(0, batch["n_earlier"].to_numpy())
            products = _prefix_scan(np.concatenate([carry, matrices]), n_preceding)
            carry = products[-1:]
            offsets = np.arange(len(products), dtype=np.int32) * 16
            product_array = pa.ListArray.from_arrays(offsets, products[1:].ravel())
            yield batch.set_column(
                batch.schema.get_field_index("matrix"), "matrix", product_array
            )

    window = Window.partitionBy(*partition_keys).orderBy(SLICE, "event_time")
    window_columns = {
        "n_earlier": row_number().over(window) - 1,
        "is_last": lead("event_time").over(window).isNull(),
    }
    sorted_df = df.withColumns(window_columns).sortWithinPartitions(
        *partition_keys, SLICE, "event_time"
    )
    return sorted_df.mapInArrow(scan_batches, sorted_df.schema).drop("n_earlier")


def _prefix_scan(matrices: np.ndarray, n_preceding: np.ndarray) -> np.ndarray:
    """Multiply each matrix by the ``n_preceding`` before it, in place (Hillis-Steele scan)."""
    max_lookback = np.minimum(n_preceding, np.arange(len(matrices)))
    stride = 1
    while len(indices := np.flatnonzero(max_lookback >= stride)):
        products = matrices[indices] @ matrices[indices - stride]
        matrices[indices] = products / products[:, 3:, 3:]
        stride *= 2
    return matrices
