"""Detect banks and files whose records have drifted from the usual fixed-width layout.

When a sender changes a field's width, all subsequent fields shift, and the load silently reads wrong amounts.
Without using the layout definitions, this job profiles how often each position of each record type holds a
space, a zero, another digit or any other character. A record is *shifted* if, from some position onwards,
offsetting it by a few characters makes it far more likely under the profile. Individual records are occasionally
corrupt, so a layout has only *drifted* when most records of a type have the same shift.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlemill.functions.sql import with_columns, to_aliased_columns, is_in
from settlemill.layouts import RECORD_LENGTH, RECORD_TYPES
from settlemill.operators.carry import compute_block_start_state, forward_fill
from settlemill.operators.feed import Feed
from settlemill.operators.records import PADDED_RECORD_BYTES, decode
from settlemill.shipping import pickle_module_by_value
from settlemill.sources.tables import read_feed

pickle_module_by_value(__name__)

SHIFTS = (-4, -3, -2, -1, 1, 2, 3, 4)

# Log-likelihood gain (natural log) that a shift must exceed for a record to count as shifted.
SHIFT_EVIDENCE_THRESHOLD = 12

# Minimum fraction and count of a type's records that must have the same shift to flag drift.
DRIFT_SHARE_THRESHOLD = 0.5
MIN_DRIFT_RECORDS = 2

# A character class is misaligned where its frequency is below the threshold. MIN_FREQUENCY is a smoothing floor.
MISALIGNMENT_THRESHOLD = 0.03
MIN_FREQUENCY = 0.002

SPACE, ZERO, DIGIT, OTHER = CLASSES = range(4)
_CLASS_OF_BYTE = np.full(256, OTHER, np.uint8)
_CLASS_OF_BYTE[list(b" 0123456789")] = [SPACE, ZERO, *[DIGIT] * 9]

_PROFILE_SHAPE = (len(RECORD_TYPES), RECORD_LENGTH, len(CLASSES))
_HAS_RECORD = f"{is_in('tp_mov', RECORD_TYPES)} AND resto IS NOT NULL"


def learn_profile(lines: DataFrame) -> np.ndarray:
    """Return a fixed-size array of log frequencies, indexed by record type, position and character class."""
    records = decode(
        lines.filter(_HAS_RECORD),
        {"type_no": "int(tp_mov)", "image": PADDED_RECORD_BYTES},
    )
    partial_counts = records.select("type_no", "image").mapInArrow(
        _count_classes, "cell bigint, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("cell")
        .agg(*to_aliased_columns(count="sum(count)"))
        .toArrow()
    )
    counts = np.zeros(_PROFILE_SHAPE)
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    return np.log(frequencies + MIN_FREQUENCY).astype(np.float32)


def with_shift(lines: DataFrame, profile: np.ndarray) -> DataFrame:
    """Add a ``fit`` struct with each record's ``shift`` (positive is right, 0 is none) and its start position.

    The struct is null for lines without a record of a known type.
    """
    best_shift_udf = F.arrow_udf(
        lambda record_types, record_bytes: _best_shifts(
            profile, record_types, record_bytes
        ),
        "shift int, from_position int",
    )
    records = decode(
        lines,
        {
            "_type_no": f"if({_HAS_RECORD}, int(tp_mov), -1)",
            "_record": PADDED_RECORD_BYTES,
        },
    )
    return records.select(
        *lines.columns, best_shift_udf("_type_no", "_record").alias("fit")
    )


def detect_layout_drift(feed: Feed) -> DataFrame:
    """Report layout drift per (file, bank), per file and per bank, with the granularity given by ``level``.

    ``drifted_types`` lists the record types whose layout has drifted. ``shift`` and ``from_position`` describe the
    drift affecting the most records. Rejected files are included, since a shift may have caused the rejection.
    """
    lines = with_shift(feed.lines, learn_profile(feed.lines))
    records = forward_fill(
        lines, compute_block_start_state(feed.lines), rejected_too=True
    ).filter("fit IS NOT NULL")
    group_keys = ["file_name", "bank", "tp_mov"]
    type_stats = (
        records.groupBy(*group_keys, "fit.shift")
        .agg(
            *to_aliased_columns(
                records="count(*)", from_position="int(round(avg(fit.from_position)))"
            )
        )
        .groupBy(group_keys)
        .agg(
            *to_aliased_columns(
                records="sum(records)",
                shifted_records="sum(if(shift != 0, records, 0))",
                commonest="max(if(shift != 0, struct(records, shift, from_position), NULL))",
            )
        )
    )
    drift_expr = f"if(commonest.records >= greatest({MIN_DRIFT_RECORDS}, records * {DRIFT_SHARE_THRESHOLD}), commonest, NULL)"
    return (
        with_columns(type_stats, drift=drift_expr)
        .groupingSets(
            [["file_name", "bank"], ["file_name"], ["bank"]], "file_name", "bank"
        )
        .agg(
            *to_aliased_columns(
                level="if(grouping(bank) = 1, 'file', if(grouping(file_name) = 1, 'bank', 'file_bank'))",
                records="sum(records)",
                shifted_records="sum(shifted_records)",
                drifted_types="array_join(sort_array(collect_set(if(drift IS NULL, NULL, tp_mov))), ' ')",
                worst="max(drift)",
            )
        )
        .selectExpr(
            "level",
            "file_name",
            "bank",
            "records",
            "shifted_records",
            "worst IS NOT NULL AS drifted",
            "drifted_types",
            "worst.shift",
            "worst.from_position",
        )
    )


def feed_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag banks and files whose records are shifted relative to the profile of the whole feed."""
    return detect_layout_drift(read_feed(spark, data_dir))


def _profile_indices(record_bytes: pa.Array) -> np.ndarray:
    """Map each record's characters to their (position, class) indices in a record type's flattened profile."""
    characters = np.frombuffer(b"".join(record_bytes.to_pylist()), np.uint8).reshape(
        -1, RECORD_LENGTH
    )
    return _CLASS_OF_BYTE[characters] + np.arange(RECORD_LENGTH, dtype=np.int16) * len(
        CLASSES
    )


def _count_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(np.prod(_PROFILE_SHAPE), np.int64)
    for batch in batches:
        indices = _profile_indices(batch["image"]) + batch["type_no"].to_numpy()[
            :, None
        ] * RECORD_LENGTH * len(CLASSES)
        counts += np.bincount(indices.ravel(), minlength=counts.size)
    (nonzero_indices,) = counts.nonzero()
    yield pa.record_batch({"cell": nonzero_indices, "count": counts[nonzero_indices]})


def _best_shifts(
    profile: np.ndarray, record_types: pa.Array, record_bytes: pa.Array
) -> pa.StructArray:
    type_numbers = record_types.to_numpy()
    indices = _profile_indices(record_bytes)
    shifts, positions = np.zeros((2, len(record_types)), np.int32)
    for type_no in np.unique(type_numbers[type_numbers >= 0]):
        (rows,) = (type_numbers == type_no).nonzero()
        reversed_indices = np.ascontiguousarray(indices[rows, ::-1], np.intp)
        best_gains = np.full(len(rows), SHIFT_EVIDENCE_THRESHOLD, np.float32)
        for shift in SHIFTS:
            gains = _log_likelihood_gains(profile[type_no], shift)[
                reversed_indices
            ].cumsum(axis=1)
            improved = gains.max(axis=1) > best_gains
            best_gains[improved] = gains[improved].max(axis=1)
            shifts[rows[improved]] = shift
            positions[rows[improved]] = RECORD_LENGTH - gains[improved].argmax(axis=1)
    return pa.StructArray.from_arrays(
        [shifts, positions], ["shift", "from_position"], mask=pa.array(type_numbers < 0)
    )


def _log_likelihood_gains(profile: np.ndarray, shift: int) -> np.ndarray:
    """Return the log-likelihood gain per position and class from moving a character ``shift`` positions left.

    Characters that remain misaligned are penalised, so a blank or truncated suffix is not mistaken for a shift.
    """
    shifted_profile = profile[
        np.clip(np.arange(RECORD_LENGTH) - shift, 0, RECORD_LENGTH - 1)
    ]
    return (
        shifted_profile
        - profile
        + np.where(shifted_profile < np.log(MISALIGNMENT_THRESHOLD), shifted_profile, 0)
    ).ravel()
