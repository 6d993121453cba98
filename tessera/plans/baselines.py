"""Simple forecasters that a model has to beat. Each takes windows and returns their future rows."""

from __future__ import annotations

import numpy as np

from tessera.operators.backtest import Windows

#: Rows of a day, recognised from a marker in the series id.
DAY_ROWS = (("-q", 96), ("-h", 24))


def _repeated(rows: np.ndarray, windows: Windows) -> np.ndarray:
    return np.repeat(rows[:, None, :], windows.y.shape[1], axis=1)


def repeat_last(windows: Windows) -> np.ndarray:
    """Every future row equals the last input row."""
    return _repeated(windows.x[:, -1], windows)


def repeat_mean(windows: Windows) -> np.ndarray:
    """Every future row holds each channel's mean over its known inputs."""
    known = ~np.isnan(windows.x)
    count = known.sum(axis=1)
    return _repeated(np.where(count > 0, np.where(known, windows.x, 0).sum(axis=1) / np.maximum(count, 1), np.nan), windows)


def day_before(windows: Windows) -> np.ndarray:
    """Every future row equals the row one day earlier."""
    day = next(rows for marker, rows in DAY_ROWS if marker in windows.series_id)
    first = windows.x.shape[1] - day
    return windows.x[:, first:first + windows.y.shape[1]]
