"""Size checks in front of broadcasts."""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Proven bounds of plans over unchanged local files: (plan hash, files) -> (max_rows, holds).
_PROVEN: dict[tuple, tuple[int, bool]] = {}
_LOCK = threading.Lock()


def _fingerprint(df: DataFrame) -> tuple | None:
    """Plan hash plus size and modification time of each input file, for local files only."""
    try:
        files = df.inputFiles()
    except Exception:
        return None
    if not files or not all(f.startswith("file:") for f in files):
        return None
    stats = []
    for f in files:
        path = f[len("file:"):]
        try:
            st = os.stat(path)
        except OSError:
            return None
        stats.append((path, st.st_size, st.st_mtime_ns))
    return df.semanticHash(), tuple(sorted(stats))


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1.

    The answer for a plan over unchanged local files is remembered, since the
    same seed files are checked by many jobs of one session.
    """
    key = _fingerprint(df)
    if key is not None:
        with _LOCK:
            known = _PROVEN.get(key)
        if known is not None and known[0] == max_rows:
            return known[1]
    holds = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        with _LOCK:
            _PROVEN[key] = (max_rows, holds)
    return holds


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """``df`` marked for broadcast when it provably has at most ``max_rows`` rows.

    Returns the (possibly hinted) frame and whether it was hinted. Beyond the
    bound the frame is returned as it is and joins fall back to a shuffle
    join, which adaptive execution splits further when keys are skewed.
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False
