"""Build uniquely keyed customer, product and service target dimensions from raw staging data.

All three use the same rules. Rows with a null id are dropped, and rows with an invalid value are rejected.
Rows that are identical after parsing are deduplicated. An id that still has *conflicting* rows is excluded,
since there is no way to tell which row is correct and keeping both would duplicate every fact that joins to it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.parsing import (
    concat_matching_names,
    percent_as_fraction,
    readable_number,
    whole_number,
)
from tallydock.operators.columns import compute_once, unreadable
from tallydock.operators.joins import skew_aware_join
from tallydock.sources.staging import SCHEMAS
from tallydock.sources.warehouse import Table

# Maximum lengths of names and currency codes, in characters.
MAX_NAME_LENGTH = 255
MAX_CURRENCY_LENGTH = 10


class Field(NamedTuple):
    """A typed column. ``read`` parses the staging column ``source`` and returns null for invalid values."""

    name: str
    data_type: str
    source: str
    read: Callable[[str], Column]


def _text_field(name: str, max_length: int) -> Field:
    return Field(
        name,
        "string",
        name,
        lambda col: F.expr(
            f"IF(length(trim({col})) <= {max_length}, trim({col}), NULL)"
        ),
    )


@dataclass(frozen=True)
class Dimension:
    """The mapping from a staging table to a dimension table. The first field is the key."""

    name: str
    staging: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def table(self) -> Table:
        return Table(
            self.name,
            ", ".join(f"{field.name} {field.data_type}" for field in self.fields),
            rebalance=False,
        )

    @property
    def set_aside_table(self) -> Table:
        return Table(
            f"{self.name}_set_aside",
            f"{SCHEMAS[self.staging]}, verdict string, bad_columns string",
        )

    def judge(self, staged: DataFrame) -> DataFrame:
        """Validate each staged row, adding a typed ``member`` struct, ``bad_columns`` and a ``verdict``."""
        parsed = compute_once(
            staged,
            {
                f"{field.source}_value": field.read(field.source)
                for field in self.fields
            },
        )
        member_fields = ", ".join(
            f"{field.source}_value AS {field.name}" for field in self.fields
        )
        error_conditions = {
            field.source: unreadable(field.source) for field in self.fields
        }
        verdict_sql = f"""CASE WHEN {self.fields[0].source} IS NULL THEN 'dropped'
            WHEN {" OR ".join(error_conditions.values())} THEN 'rejected' ELSE 'usable' END"""
        return parsed.select(
            *staged.columns,
            F.expr(f"struct({member_fields}) AS member"),
            F.expr(f"{verdict_sql} AS verdict"),
            concat_matching_names(
                {
                    name: F.expr(condition)
                    for name, condition in error_conditions.items()
                }
            ).alias("bad_columns"),
        )

    def per_key(self, validated: DataFrame, *group_columns: str) -> DataFrame:
        """Aggregate validated rows by key into a row count, whether all rows are equal, and a representative row."""
        return validated.groupBy(
            F.col(f"member.{self.key}").alias("member_key"), *group_columns
        ).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(member) = max(member) AS agreed"),
            F.expr("min(member) AS member"),
        )

    def members(self, staged: DataFrame, *group_columns: str) -> DataFrame:
        """Return the deduplicated dimension rows. If ``group_columns`` are given, process each group independently."""
        attributes = [f"member.{field.name}" for field in self.fields[1:]]
        deduplicated = self.per_key(
            self.judge(staged).where("verdict = 'usable'"), *group_columns
        ).where("agreed")
        return deduplicated.selectExpr(
            f"member_key AS {self.key}", *attributes, *group_columns
        )

    def set_aside(self, staged: DataFrame, *group_columns: str) -> DataFrame:
        """Return the raw rejected and conflicting rows to quarantine, with the reason for each."""
        validated = self.judge(staged)
        join_keys = ["member_key", *group_columns]
        conflicts = (
            self.per_key(validated.where("verdict = 'usable'"), *group_columns)
            .where("NOT agreed")
            .select(*join_keys, "agreed")
        )
        keyed = validated.selectExpr(
            "* EXCEPT (member)", f"member.{self.key} AS member_key"
        )
        return (
            skew_aware_join(keyed, conflicts, join_keys, "left")
            .withColumn(
                "verdict",
                F.expr("IF(verdict = 'usable' AND NOT agreed, 'clashing', verdict)"),
            )
            .where("verdict IN ('rejected', 'clashing')")
            .drop("member_key", "agreed")
        )


TARGET_COLUMN_BY_FLAG = {
    "on_time": "ontime_target",
    "in_full": "infull_target",
    "otif": "otif_target",
}
TARGET_NAMES = tuple(TARGET_COLUMN_BY_FLAG.values())
_TARGET_FIELDS = tuple(
    Field(name, "decimal(18,6)", f"{name}_pct", percent_as_fraction)
    for name in TARGET_NAMES
)

CUSTOMERS = Dimension(
    "dim_customers",
    "stg_dim_customers",
    (
        Field("customer_id", "bigint", "customer_id", whole_number),
        _text_field("customer_name", MAX_NAME_LENGTH),
        _text_field("city", MAX_NAME_LENGTH),
        _text_field("currency", MAX_CURRENCY_LENGTH),
    ),
)
PRODUCTS = Dimension(
    "dim_products",
    "stg_dim_products",
    (
        Field("product_id", "string", "product_id", F.trim),
        _text_field("product_name", MAX_NAME_LENGTH),
        _text_field("category", MAX_NAME_LENGTH),
        Field("price_inr", "decimal(18,4)", "price_inr", readable_number),
        Field("price_usd", "decimal(18,4)", "price_usd", readable_number),
    ),
)
TARGETS = Dimension(
    "dim_targets_orders",
    "stg_dim_targets_orders",
    (Field("customer_id", "string", "customer_id", F.trim), *_TARGET_FIELDS),
)
TARGET_CHANGES = Dimension(
    "target_changes",
    "stg_target_changes",
    (
        Field(
            "customer_id",
            "string",
            "customer_id",
            lambda col: whole_number(col).cast("string"),
        ),
        *_TARGET_FIELDS,
    ),
)
DIMENSIONS = (CUSTOMERS, PRODUCTS, TARGETS)


def get_valid_target_changes(staged: DataFrame) -> DataFrame:
    """Return one row per valid change: the numeric customer id as a string and a ``change`` struct that sorts by load time."""
    change_fields = ", ".join(
        ["loaded_at", *(f"member.{name} AS {name}" for name in TARGET_NAMES)]
    )
    valid_changes = TARGET_CHANGES.judge(staged).where("verdict = 'usable'")
    return valid_changes.selectExpr(
        "member.customer_id", f"struct({change_fields}) AS change"
    )
