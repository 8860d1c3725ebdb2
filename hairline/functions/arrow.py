"""Turning a numpy function of bulky values into a column function."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import compress
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hairline.runtime import configure_for_large_rows

# A result can be thousands of times larger than its input, so results leave in small batches.
_RESULTS_PER_BATCH = 64


def apply_batched_udf(
    name: str,
    column: Column,
    data_type: str,
    setup: Callable[[], Callable[[Iterable], Iterable]],
    unpack: Callable[[pa.Array], Iterable] = lambda values: values.to_pylist(),
) -> Column:
    """Applies a function from some unpacked values to their results; null gives null. setup builds it once per task."""
    configure_for_large_rows(SparkSession.active())
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = setup()
        for batch in batches:
            for start in range(0, len(batch), _RESULTS_PER_BATCH):
                values = batch.slice(start, _RESULTS_PER_BATCH)
                present = values.is_valid().to_pylist()
                results = iter(
                    function(compress(unpack(values), present)) if any(present) else ()
                )
                yield pa.array(
                    [next(results) if is_present else None for is_present in present],
                    arrow_type,
                )

    apply.__name__ = name
    return arrow_udf(apply, result_type)(column)


def apply_scalar_udf(
    name: str,
    column: Column,
    data_type: str,
    setup: Callable[[], Callable[[Any], Any]],
    unpack: Callable[[pa.Array], Iterable] = lambda values: values.to_pylist(),
) -> Column:
    """per_slice for a function of one value."""
    return apply_batched_udf(
        name, column, data_type, lambda: partial(map, setup()), unpack
    )
