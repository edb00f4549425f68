"""Estimate indicator trends with the Hodrick-Prescott filter."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from tenorline.functions.aggregates import collect_sorted_records
from tenorline.functions.arrays import map_arrays

# Standard smoothing parameter for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHING = 129_600


def compute_indicator_trends(
    indicators: DataFrame, smoothing: float = MONTHLY_SMOOTHING
) -> DataFrame:
    """Add each series' ``trend`` to its rows. Rows are treated as equally spaced, ignoring gaps."""
    values = col("rows.obs_value").cast("array<double>")
    return (
        indicators.groupBy("economy_id", "series_name")
        .agg(collect_sorted_records("obs_date", "obs_value").alias("rows"))
        .withColumn(
            "trend",
            map_arrays(
                lambda v: _hodrick_prescott_filter(v, smoothing), "double", values
            ),
        )
        .select("economy_id", "series_name", inline(arrays_zip("rows", "trend")))
        .select("economy_id", "series_name", "rows.*", "trend")
    )


def _hodrick_prescott_filter(values: np.ndarray, smoothing: float) -> np.ndarray:
    """Minimize squared error plus ``smoothing`` times squared second differences, exactly.

    With the series extended symmetrically, the solution is a division in the frequency domain.
    The extension also penalizes the slope at each end; a rank-two Woodbury correction removes
    those two terms.
    """
    size = len(values)
    if size < 3:
        return values
    end_slopes = np.zeros((2, size))
    end_slopes[0, :2] = end_slopes[1, -2:] = (1, -1)

    signals = np.vstack([values, end_slopes])
    spectrum = np.fft.rfft(np.hstack([signals, signals[:, ::-1]]))
    roughness = (2 * np.sin(np.pi * np.fft.rfftfreq(2 * size))) ** 4
    filtered = np.fft.irfft(spectrum / (1 + smoothing * roughness))[:, :size]

    trend, end_responses = filtered[0], filtered[1:]
    coupling = np.eye(2) / smoothing - end_slopes @ end_responses.T
    return trend + np.linalg.solve(coupling, end_slopes @ trend) @ end_responses
