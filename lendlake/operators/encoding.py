"""One-hot encoding with readable feature names and a vocabulary that can be saved.

`StringIndexer` with `OneHotEncoder` gives nulls and unseen values their own index and loses the
names. Here both encode as zeros, and every index has a name that can be used in a CSV header.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    isnotnull,
    lit,
    octet_length,
    raise_error,
    transform,
    translate,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructType

from lendlake.functions.arrays import array_literal, one_hot
from lendlake.operators.joins import hint_join_strategy
from lendlake.operators.numbering import with_row_number
from lendlake.session import locked_cached_property
from lendlake.sources.files import join_path
from lendlake.sources.scratch import create_small_dataframe

FEATURES = "features"
UNSEEN_VALUES = "unseen_values"

# Maximum categories per column to inline in the query plan. Larger columns use a lookup join.
INLINE_LIMIT = 10_000

# Characters stripped from indicator names.
DROPPED_FROM_NAMES = " ."

NullPolicy = Literal["zero", "skip", "error"]

_ENTRY_SCHEMA = "column_name string, value string, row_count bigint, feature_index int"
_ROLE_SCHEMA = "numeric array<string>, text array<string>"
_ID_OR_DATE = re.compile(r"(^|_)id($|_)|date")


@dataclass(frozen=True)
class ColumnRoles:
    """The numeric and categorical (`text`) columns that make up a feature vector."""

    numeric: tuple[str, ...]
    text: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType, leave_out: Collection[str] = ()) -> ColumnRoles:
        """Infer roles from data types, excluding ID and date columns by name."""
        fields = [
            f
            for f in schema
            if f.name not in leave_out and not _ID_OR_DATE.search(f.name)
        ]
        return cls(
            numeric=tuple(
                f.name for f in fields if isinstance(f.dataType, NumericType)
            ),
            text=tuple(f.name for f in fields if isinstance(f.dataType, StringType)),
        )


class Vocabulary:
    """The layout of a feature vector: the numeric columns, then one indicator per category.

    Indicators are ordered by column and then by value in code point order.
    """

    def __init__(
        self,
        roles: ColumnRoles,
        entries_df: DataFrame,
        inline_limit: int = INLINE_LIMIT,
    ) -> None:
        self.roles = roles
        self._entries = entries_df
        self._inline_limit = inline_limit

    @classmethod
    def fit(
        cls, df: DataFrame, roles: ColumnRoles, inline_limit: int = INLINE_LIMIT
    ) -> Vocabulary:
        """Index the values of all categorical columns in one pass. No category is dropped."""
        counts_df = (
            df.unpivot([], list(roles.text), "column_name", "value")
            .filter(isnotnull("value"))
            .groupBy("column_name", "value")
            .agg(count("*").alias("row_count"))
        )
        first_index = len(roles.numeric)
        count_rows = counts_df.take(inline_limit + 1)
        if len(count_rows) <= inline_limit:
            count_rows.sort(
                key=lambda row: (roles.text.index(row.column_name), row.value)
            )
            indexed_rows = [
                (*row, index) for index, row in enumerate(count_rows, first_index)
            ]
            entries_df = create_small_dataframe(
                df.sparkSession, indexed_rows, _ENTRY_SCHEMA
            )
        else:
            column_position = array_position(
                array_literal(roles.text, "string"), col("column_name")
            )
            entries_df = with_row_number(
                counts_df, [column_position, "value"], "feature_index", first_index
            )
            entries_df = entries_df.withColumn(
                "feature_index", col("feature_index").cast("int")
            )
        return cls(roles, entries_df, inline_limit)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, inline_limit: int = INLINE_LIMIT
    ) -> Vocabulary:
        numeric_cols, categorical_cols = (
            spark.read.schema(_ROLE_SCHEMA).parquet(join_path(path, "roles")).first()
        )
        entries_df = spark.read.schema(_ENTRY_SCHEMA).parquet(
            join_path(path, "entries")
        )
        return cls(
            ColumnRoles(tuple(numeric_cols), tuple(categorical_cols)),
            entries_df,
            inline_limit,
        )

    def save(self, path: str) -> None:
        """Write the vocabulary under `path`, overwriting any existing one."""
        spark = self._entries.sparkSession
        roles_df = create_small_dataframe(
            spark, [(self.roles.numeric, self.roles.text)], _ROLE_SCHEMA
        )
        entries_df = (
            self._entries if self._few_entries is None else self._entries.coalesce(1)
        )
        entries_df.write.mode("overwrite").parquet(join_path(path, "entries"))
        roles_df.write.mode("overwrite").parquet(join_path(path, "roles"))

    @property
    def width(self) -> int:
        """The length of an encoded vector."""
        return len(self.roles.numeric) + sum(self._sizes.values())

    def describe(self) -> DataFrame:
        """Return one row per indicator, with its feature name and a name collision flag."""
        feature_name = translate(
            concat_ws("_", "column_name", "value"), DROPPED_FROM_NAMES, ""
        )
        has_collision = count("*").over(Window.partitionBy("feature_name")) > 1
        return self._entries.select(
            "column_name",
            "value",
            "feature_index",
            feature_name.alias("feature_name"),
            "row_count",
        ).withColumn("name_collides", has_collision)

    @locked_cached_property
    def feature_names(self) -> list[str]:
        """Feature names in vector order. Values that differ only by spaces or dots share a name."""
        indicators = sorted(
            self.describe().select("feature_index", "feature_name").collect()
        )
        return [*self.roles.numeric, *(name for _, name in indicators)]

    def encode(self, df: DataFrame, null_policy: NullPolicy = "zero") -> DataFrame:
        """Add the `features` vector and `unseen_values`, the count of out-of-vocabulary values.

        `null_policy` controls how numeric nulls are handled: fill with zero, skip the row, or fail
        the job. Null and unseen categories always encode as zeros.
        """
        numeric_cols = self.roles.numeric
        categorical_cols = self.roles.text
        if null_policy == "skip":
            df = df.dropna(subset=list(numeric_cols))
        indexed_df, positions = self._locate(df)
        indicators = [
            one_hot(positions[name], self._sizes[name]) for name in categorical_cols
        ]
        unseen_flags = [
            (isnotnull(name) & (positions[name] == 0)).cast("int")
            for name in categorical_cols
        ]
        return indexed_df.select(
            *df.columns,
            concat(_numeric_array(numeric_cols, null_policy), *indicators).alias(
                FEATURES
            ),
            sum(unseen_flags).alias(UNSEEN_VALUES),
        )

    @locked_cached_property
    def _few_entries(self) -> list[Row] | None:
        """All entries collected to the driver, or None if they exceed the inline limit."""
        entries = self._entries.take(self._inline_limit + 1)
        return entries if len(entries) <= self._inline_limit else None

    @locked_cached_property
    def _sizes(self) -> dict[str, int]:
        if self._few_entries is None:
            counts = Counter(
                dict(self._entries.groupBy("column_name").count().collect())
            )
        else:
            counts = Counter(row.column_name for row in self._few_entries)
        return {name: counts[name] for name in self.roles.text}

    @locked_cached_property
    def _inline_values(self) -> dict[str, list[str]]:
        """The ordered categories of each column small enough to inline in the query plan."""
        inline_cols = [
            name
            for name, cardinality in self._sizes.items()
            if cardinality <= self._inline_limit
        ]
        entries = self._few_entries
        if entries is None:
            entries = self._entries.filter(
                col("column_name").isin(inline_cols)
            ).collect()
        entries = sorted(entries, key=lambda row: row.feature_index)
        return {
            name: [row.value for row in entries if row.column_name == name]
            for name in inline_cols
        }

    def _locate(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Look up each category's 1-based position within its column, or 0 if null or unseen.

        Only high-cardinality columns need a join. Their lookup tables are broadcast if small enough.
        """
        positions = {}
        last_index = len(self.roles.numeric) - 1
        for name, cardinality in self._sizes.items():
            if name in self._inline_values:
                categories = array_literal(self._inline_values[name], "string")
                positions[name] = zeroifnull(array_position(categories, col(name)))
            else:
                position = (col("feature_index") - last_index).alias(f"_{name}")
                column_entries_df = self._entries.filter(col("column_name") == name)
                [text_bytes] = column_entries_df.agg(
                    F.sum(octet_length("value"))
                ).first()
                lookup_df = column_entries_df.select(col("value").alias(name), position)
                df = df.join(
                    hint_join_strategy(lookup_df, 2 * cardinality + text_bytes // 8),
                    name,
                    "left",
                )
                positions[name] = zeroifnull(f"_{name}")
            last_index += cardinality
        return df, positions


def _numeric_array(columns: Sequence[str], null_policy: NullPolicy) -> Column:
    """Combine the columns into one array of non-null doubles.

    `transform` also keeps whole-stage codegen from fusing the encoding with the scan. The fused
    method exceeds the JVM's 8,000-byte JIT compilation limit and runs several times slower.
    """
    if null_policy not in get_args(NullPolicy):
        raise ValueError(
            f"nulls must be one of {get_args(NullPolicy)}, not {null_policy!r}"
        )

    def handle_null(value: Column, index: Column) -> Column:
        if null_policy != "error":
            return coalesce(value, lit(0.0))
        name = array_literal(columns, "string")[index]
        return coalesce(value, raise_error(format_string("Feature %s is null", name)))

    elements_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return transform(expr(f"array({elements_sql})"), handle_null)


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Sanitise and deduplicate names for use as table columns or a file header.

    A case-insensitive duplicate of an earlier name gets the first free suffix: _2, _3 and so on.
    Control characters become underscores.
    """
    sanitised_names = [re.sub(r"[\x00-\x1f\x7f]", "_", name) for name in names]
    reserved = {name.casefold() for name in sanitised_names}
    seen = set()
    unique_names = []
    for name in sanitised_names:
        if name.casefold() in seen:
            candidates = (f"{name}_{suffix}" for suffix in itertools.count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.casefold() not in reserved
            )
        reserved.add(name.casefold())
        seen.add(name.casefold())
        unique_names.append(name)
    return unique_names
