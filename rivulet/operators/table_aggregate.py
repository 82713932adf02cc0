"""User table aggregates: several output rows per group from user functions, combined map-side.

A table aggregate is given as four plain functions over dict accumulators:
``create()``, ``accumulate(acc, rows)`` (rows: a pandas frame of one key's
rows), ``merge(acc, other)`` and ``emit(acc) -> list of output dicts``.

Phase one streams every task's rows through ``mapInPandas`` and keeps one
accumulator per key seen by the task, emitting them when the task's input
ends - the partial aggregation Spark does for built-in aggregates.  Phase
two groups the accumulators by key (at most one per task and key) and
merges and emits them.  So a hot key never brings its rows together; only
its accumulators meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from rivulet.session import ship_package


def table_aggregate(df: DataFrame, keys: Sequence[str],
                    create: Callable[[], dict], accumulate: Callable[[dict, pd.DataFrame], dict],
                    merge: Callable[[dict, dict], dict], emit: Callable[[dict], list[dict]],
                    acc_schema: str, out_schema: str) -> DataFrame:
    """Apply a user table aggregate per key; ``acc_schema`` lists the accumulator fields."""
    ship_package(df.sparkSession)
    key_cols = list(keys)
    acc_fields = [f.strip().split(" ")[0] for f in acc_schema.split(",")]
    out_fields = [f.strip().split(" ")[0] for f in out_schema.split(",")]
    key_types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in key_cols)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, dict] = {}
        for pdf in batches:
            for k, rows in pdf.groupby(key_cols, sort=False, dropna=False):
                k = k if isinstance(k, tuple) else (k,)
                accs[k] = accumulate(accs.get(k) or create(), rows)
        if accs:
            yield pd.DataFrame([[*k, *[a[f] for f in acc_fields]] for k, a in accs.items()],
                               columns=[*key_cols, *acc_fields])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for row in pdf.to_dict("records"):
            acc = merge(acc, {f: row[f] for f in acc_fields})
        key_values = {k: pdf[k].iloc[0] for k in key_cols}
        out = [{**key_values, **r} for r in emit(acc)]
        return pd.DataFrame(out, columns=out_fields)

    partials = df.mapInPandas(partial, f"{key_types}, {acc_schema}")
    return partials.groupBy(*key_cols).applyInPandas(final, out_schema)
