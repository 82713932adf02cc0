"""General keyed left fold with a user-supplied step function.

For reducers that built-in aggregates cannot express.  Rows are clustered
by key and sorted by the order columns, then one streaming ``mapInPandas``
pass carries each key's accumulator from row to row and emits one output
row per input row, as a keyed stream reducer does.  A key's rows are
streamed, never collected, but a key is processed by one task: prefer the
built-in operators (``running``, ``Scan``) whenever the fold is an
associative aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from rivulet.session import ship_package


def keyed_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               step: Callable[[dict | None, dict], dict], schema: str) -> DataFrame:
    """Apply ``acc = step(acc, row)`` per key in order; emit ``acc`` after every row.

    ``step`` receives the previous accumulator (None for the key's first row)
    and the row as a dict, and returns the new accumulator: a dict with the
    fields of ``schema``.
    """
    ship_package(df.sparkSession)
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    key_cols = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, None
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                k = tuple(row[c] for c in key_cols)
                if k != current:
                    current, acc = k, None
                acc = step(acc, row)
                out.append([acc[n] for n in names])
            if out:
                yield pd.DataFrame(out, columns=names)

    clustered = df.repartition(*key_cols).sortWithinPartitions(*key_cols, *order)
    return clustered.mapInPandas(run, schema)
