"""Join helpers: broadcast a side only after its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension, in rows, that is broadcast to every task. Dimensions are
#: catalogues and lists (exams, clinics, modalities, calendar, holidays) that
#: grow with the business, not with activity.
BROADCAST_MAX_ROWS = 200_000

#: Largest optimizer size estimate, in bytes, of a side that may be broadcast.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Row-count proofs already made in this process, by semantic plan hash and size estimate.
_PROVEN: dict[int, bool] = {}


def _estimated_bytes(df: DataFrame) -> int | None:
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def proven_small(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
    remember: bool = True,
) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows.

    The row bound is proven by a count that stops after ``max_rows + 1`` rows;
    the proof is remembered per plan and size estimate (unless ``remember`` is
    false, as for data of one micro-batch), so a table that has grown since is
    counted again.
    """
    estimate = _estimated_bytes(df)
    if estimate is not None and estimate > max_bytes:
        return False
    key = None
    if remember and estimate is not None:
        try:
            key = hash((df.semanticHash(), max_rows, estimate))
        except Exception:
            key = None
    small = _PROVEN.get(key) if key is not None else None
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _PROVEN[key] = small
    return small


def broadcast_small(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
    remember: bool = True,
) -> DataFrame:
    """Hint a broadcast when :func:`proven_small` holds for ``df``.

    A larger side is returned unhinted: the planner then shuffles both sides,
    and adaptive execution may still switch strategy from the sizes it
    measures.
    """
    return F.broadcast(df) if proven_small(df, max_rows, max_bytes, remember) else df
