"""Aggregate at several grains in one pass."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping_id, when


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by each of the named grouping sets.

    Columns outside a grouping set are null. The ``grain`` column distinguishes such a subtotal
    from a group whose key is actually null.
    """
    columns = list(dict.fromkeys(chain.from_iterable(grains.values())))

    def get_grouping_id(grouping_set: Sequence[str]) -> int:
        return int(
            "".join("0" if column in grouping_set else "1" for column in columns), 2
        )

    grain_labels = [
        when(grouping_id() == get_grouping_id(group_by), name)
        for name, group_by in grains.items()
    ]
    totals = df.groupingSets(list(grains.values()), *columns).agg(
        *aggregates, coalesce(*grain_labels).alias("grain")
    )
    return totals.select("grain", *totals.drop("grain").columns)
