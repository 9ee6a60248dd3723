"""Vectorized recurrences over demand time series."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct


def apply_per_series(
    func: Callable[..., np.ndarray], output_size: int, *extra_cols: Column | str
) -> Column:
    """Apply ``func`` to the array column ``units``, producing ``output_size`` values per series.

    Series are batched by length. ``func`` receives a (months, series) matrix and one vector per column in
    ``extra_cols``. Spark would interpret the recurrence element by element; NumPy vectorizes it across the batch.
    """

    @arrow_udf("array<double>")
    def process_batch(batch: pa.Array) -> pa.Array:
        units, *extras = batch.flatten()
        lengths = units.value_lengths().to_numpy()
        values = units.flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        results = np.empty((len(units), output_size))
        for length in np.unique(lengths):
            mask = lengths == length
            history = values[np.add.outer(np.arange(length), starts[mask])]
            results[mask] = func(
                history, *(extra.to_numpy()[mask] for extra in extras)
            ).T
        return pa.ListArray.from_arrays(
            np.arange(len(units) + 1, dtype=np.int32) * output_size, results.ravel()
        )

    return process_batch(struct("units", *extra_cols))
