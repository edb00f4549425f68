"""Principal component analysis (PCA) of yield curves across all economies."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenorline.conventions import STANDARD_TENORS, Tenor
from tenorline.operators.curves import get_curves_with_maturities, yield_column

_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "maturity": pa.string(),
        "loading": pa.float64(),
        "explained_share": pa.float64(),
        "curves": pa.int64(),
    }
)


def compute_principal_components(
    yields: DataFrame,
    tenors: Sequence[Tenor] = STANDARD_TENORS,
    num_components: int = 3,
) -> DataFrame:
    """Return each maturity's loading on the top principal components of the complete curves.

    Each component's sign is chosen so that its largest loading by magnitude is positive. The result
    is empty if the curves have zero variance.
    """
    maturities = [tenor.maturity for tenor in tenors]
    num_curves, scatter = _compute_scatter_matrix(
        get_curves_with_maturities(yields, maturities), maturities
    )
    rows = []
    if scatter.trace() > 0:
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        for component in range(1, num_components + 1):
            vector, variance_ratio = (
                eigenvectors[:, -component],
                eigenvalues[-component] / scatter.trace(),
            )
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (component, *point, variance_ratio, num_curves)
                for point in zip(maturities, loadings)
            ]
    table = pa.Table.from_pylist(
        [dict(zip(_LOADINGS_SCHEMA.names, row)) for row in rows], _LOADINGS_SCHEMA
    )
    return yields.sparkSession.createDataFrame(table)


def _compute_scatter_matrix(
    curves: DataFrame, maturities: Sequence[str]
) -> tuple[int, np.ndarray]:
    """Compute the curve count and a scaled covariance matrix in a single aggregation."""
    columns = list(map(yield_column, maturities))
    num_columns = len(columns)
    upper_indices = np.triu_indices(num_columns)
    # Rounding to integer basis points keeps sums of doubles exact for up to billions of curves.
    curves_bps = curves.selectExpr(
        *(f"rint(double(`{name}`) * 100) AS `{name}`" for name in columns)
    )
    count, *sums = curves_bps.selectExpr(
        "count(*)",
        *(f"sum(`{name}`)" for name in columns),
        *(f"sum(`{columns[i]}` * `{columns[j]}`)" for i, j in zip(*upper_indices)),
    ).first()

    scatter = np.zeros((num_columns, num_columns))
    if count > 1:
        totals = sums[:num_columns]
        products = sums[num_columns:]
        for i, j, product in zip(*upper_indices, products):
            scatter[i, j] = scatter[j, i] = count * int(product) - int(totals[i]) * int(
                totals[j]
            )
    return count, scatter
