"""Set-based changes to stored tables, and the differences that changes make."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.distribution import join_per_key
from tidemill.sources.versioned import VersionedTable
from tidemill.workspace import materialize


def delete_where(table: VersionedTable, condition: Column) -> int:
    """Remove the rows for which `condition` is true and return how many there were.

    Rows for which it is null stay. The table is not rewritten if nothing matches.
    """
    rows = table.read()
    affected = rows.filter(condition).count()
    if affected:
        table.replace(rows.filter(~F.coalesce(condition, F.lit(False))))
    return affected


def _require_unique(changes: DataFrame, keys: Sequence[str]) -> None:
    if repeated := changes.groupBy(*keys).count().filter("count > 1").take(1):
        raise ValueError(
            f"Changes must hold each key once, but there is {repeated[0].asDict()}."
        )


def upsert_by_key(
    table: VersionedTable, changes: DataFrame, keys: Sequence[str]
) -> None:
    """Let each row of `changes`, which holds a key at most once, replace the rows with its key or else be added."""
    _require_unique(changes, keys)
    if table.exists():
        changes = join_per_key(
            table.read(), changes.select(*keys), keys, "left_anti"
        ).unionByName(changes)
    table.replace(changes)


def update_by_key(
    table: VersionedTable, changes: DataFrame, keys: Sequence[str]
) -> int:
    """Overwrite the other columns of `changes`, nulls included, in the rows that have their key; return how many.

    `changes` holds a key at most once. Keys that the table lacks are ignored, and the table is not
    rewritten if it lacks them all.
    """
    changes = materialize(changes, "changes")
    _require_unique(changes, keys)
    rows = table.read()
    columns = changes.drop(*keys).columns
    affected = rows.join(changes, list(keys), "left_semi").count()
    if affected:
        new = F.col("_new")
        matched = rows.join(
            changes.select(*keys, F.struct(columns).alias("_new")), list(keys), "left"
        )
        values = {
            name: F.when(new.isNull(), F.col(name)).otherwise(new[name])
            for name in columns
        }
        table.replace(matched.withColumns(values).to(rows.schema))
    return affected


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows `added` and `removed` between two versions of a table, compared as multisets in one shuffle."""
    signed = before.withColumn("change", F.lit(-1)).unionByName(
        after.withColumn("change", F.lit(1))
    )
    return net_differences(signed)


def net_differences(signed: DataFrame) -> DataFrame:
    """Sum the column `change` over equal rows, and report each nonzero sum as an `action` and its `copies`."""
    change = F.col("change")
    return (
        signed.groupBy(signed.drop("change").columns)
        .agg(F.sum(change).alias("change"))
        .filter(change != 0)
        .withColumns(
            {
                "action": F.when(change > 0, "added").otherwise("removed"),
                "copies": F.abs(change),
            }
        )
        .drop("change")
    )
