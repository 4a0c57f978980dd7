"""Aggregates over related tables, without joining them into one.

Tables are related by shared columns, as in a dashboard's data model. A group of one table's rows
reaches the rows of any other table along these relationships. Each reached row counts once
for the group, however many paths lead to it, so measures of different tables can stand
side by side and none is multiplied by another table's rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Measure:
    """``fold``, an aggregate function, of ``value`` over the rows of ``table``."""

    table: str
    value: Column
    fold: Callable[[Column], Column]


def path_between(links: dict[tuple[str, str], list[str]], start: str, end: str) -> list[tuple[str, list[str]]]:
    """The fewest steps from one table to another: each step's table and the columns that lead there."""
    paths = {start: []}
    waiting = [start]
    for table in waiting:
        for (a, b), columns in links.items():
            if table in (a, b) and (other := b if table == a else a) not in paths:
                paths[other] = [*paths[table], (other, columns)]
                waiting.append(other)
    if end not in paths:
        raise ValueError(f"no relationship leads from {start} to {end}")
    return paths[end]


def related_aggregate(tables: dict[str, DataFrame], links: dict[tuple[str, str], list[str]], root: str, by: dict[str, Column],
                      measures: dict[str, Measure], filters: dict[str, Column] | None = None) -> DataFrame:
    """One row per group of the ``root`` table's rows, with measures of any related tables.

    ``links`` names the columns that two tables share. Along the path to a measure's table only
    the distinct keys of a group are carried on, and a table's rows must pass its filter, on the way as
    well as at the end. NULL keys match nothing; NULL is a group like any other. Measures
    are aggregated together in one pass, and see NULL where a group reaches no row.
    """
    kept = {name: df.where(filters[name]) if filters and name in filters else df for name, df in tables.items()}
    groups = [f"_group{k}" for k in range(len(by))]
    start = kept[root].select("*", *[c.alias(g) for g, c in zip(groups, by.values())])
    tasks = int(start.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stacked = None
    for table in dict.fromkeys([root, *(m.table for m in measures.values())]):
        rows, carried = start, None
        path = path_between(links, root, table)
        for (name, columns), (_, onward) in zip(path, [*path[1:], (None, None)]):
            if carried != columns:
                # Few bytes can be many keys, so their number of tasks is fixed and not left to the size of the shuffle.
                rows = rows.select(*groups, *columns).repartition(tasks, *groups, *columns).distinct()
            # A table on the way that is left by the keys that led to it only has to hold them.
            carried = columns if onward == columns else None
            rows = rows.join(kept[name], columns, "left_semi" if carried else "inner")
        rows = rows.select(*groups, *[m.value.alias(name) for name, m in measures.items() if m.table == table])
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    folded = stacked.groupBy(*groups).agg(*[m.fold(F.col(name)).alias(name) for name, m in measures.items()])
    return folded.select(*[F.col(g).alias(name) for g, name in zip(groups, by)], *measures)
