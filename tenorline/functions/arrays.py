"""NumPy UDF wrappers for time series recurrences that SQL window functions cannot express."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, pandas_udf


def map_arrays(
    func: Callable[..., np.ndarray], element_type: str, *arrays: Column
) -> Column:
    """Apply ``func`` to each row's numeric ``arrays`` and return the resulting array.

    Each row holds one series, bounded at one value per day regardless of table size. Thousands of
    series are sent to Python in a single Arrow batch, while their keys, dates and decimals stay in
    the JVM.
    """

    @pandas_udf(f"array<{element_type}>")
    def apply_to_series(*columns: pd.Series) -> pd.Series:
        return pd.Series([func(*row) for row in zip(*columns)], dtype=object)

    return apply_to_series(*arrays)


def map_matrix(
    func: Callable[[np.ndarray], np.ndarray], *columns: Column | str
) -> Column:
    """Apply ``func`` to each batch of rows as a matrix, returning one result array per input row.

    Nulls are converted to NaN on input, and NaNs to null on output.
    """

    @arrow_udf("array<double>")
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        matrix = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        result = func(matrix)
        offsets = np.arange(0, result.size + 1, result.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(result.ravel(), from_pandas=True)
        )

    return apply_to_batch(array(*columns).cast("array<double>"))
