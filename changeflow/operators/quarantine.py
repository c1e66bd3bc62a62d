"""Contract checks: split a feed into valid records and rejects with reasons.

A value is rejected when a required field is null or an enum field holds a symbol outside its
domain (exact match, case matters). Tombstones are valid. Reasons are the sorted distinct
``missing:<field>`` and ``enum:<field>`` strings. The check is a row-local expression, so it
runs inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from changeflow.schemas import ENUM_FIELDS, FEED_VALUES, NULLABLE_FIELDS


def _element_missing(field: str):
    return lambda e: e.isNotNull() & e[field].isNull()


def _checks(feed: str) -> list[Column]:
    value_type: StructType = FEED_VALUES[feed]
    nullable = NULLABLE_FIELDS[feed]
    enums = ENUM_FIELDS[feed]
    checks: list[Column] = []
    for field in value_type.fields:
        name = field.name
        col = F.col(f"value.{name}")
        if name not in nullable:
            checks.append(F.when(col.isNull(), F.lit(f"missing:{name}")))
        if isinstance(field.dataType, StructType):
            for sub in field.dataType.fields:
                path = f"{name}.{sub.name}"
                if path not in nullable:
                    checks.append(
                        F.when(col.isNotNull() & F.col(f"value.{path}").isNull(),
                               F.lit(f"missing:{path}"))
                    )
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, StructType
        ):
            checks.append(
                F.when(F.exists(col, lambda e: e.isNull()), F.lit(f"missing:{name}"))
            )
            for sub in field.dataType.elementType.fields:
                path = f"{name}.{sub.name}"
                if path not in nullable:
                    checks.append(
                        F.when(F.exists(col, _element_missing(sub.name)), F.lit(f"missing:{path}"))
                    )
        if name in enums:
            checks.append(
                F.when(col.isNotNull() & ~col.isin(*enums[name]), F.lit(f"enum:{name}"))
            )
    return checks


def reject_reasons(feed: str) -> Column:
    """Sorted distinct reasons why a record of ``feed`` is rejected; empty for valid records."""
    checks = _checks(feed)
    reasons = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return F.when(F.col("value").isNull(), F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_distinct(reasons))
    )


def is_valid(feed: str) -> Column:
    """True for records the contract accepts (tombstones included)."""
    checks = _checks(feed)
    if not checks:
        return F.lit(True)
    any_bad = reduce(lambda a, b: a | b, [c.isNotNull() for c in checks])
    return F.col("value").isNull() | ~any_bad


def valid_records(log: DataFrame, feed: str) -> DataFrame:
    """The records of ``log`` that pass the contract of ``feed``; replays are not removed."""
    return log.where(is_valid(feed))


def rejected_records(log: DataFrame, feed: str) -> DataFrame:
    """One row per rejected record: ``feed, partition, offset, key, reasons``."""
    return (
        log.where(~is_valid(feed))
        .select(
            F.lit(feed).alias("feed"), "partition", "offset", "key",
            reject_reasons(feed).alias("reasons"),
        )
        .dropDuplicates(["partition", "offset"])
    )


def quarantine(logs: dict[str, DataFrame]) -> DataFrame:
    """Rejected records of several feeds, unioned."""
    parts = [rejected_records(df, feed) for feed, df in logs.items()]
    return reduce(DataFrame.unionByName, parts)
