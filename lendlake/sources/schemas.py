"""Schemas and delimited export formats for the bank's eight tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, with columns in file order, and its export format.

    The primary key is the first column unless `keyed_by` overrides it. `titled` indicates whether
    the file header contains the column names, and `optional` lists the columns a file may omit.
    """

    name: str
    schema: str
    separator: str = ";"
    loaded_as: str | None = None
    keyed_by: str | None = None
    titled: bool = True
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to SQL type."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def key(self) -> str:
        return self.keyed_by or next(iter(self.types))

    @property
    def book_name(self) -> str:
        """The table's name in the bank's source data."""
        return f"bank_{self.name}"

    @property
    def file_name(self) -> str:
        """The name of the table's file in an export."""
        return f"{self.name}.csv"

    @property
    def loaded_name(self) -> str:
        """The name of the target table that the loader writes to."""
        return self.loaded_as or self.name

    def laid_out_as(self, header_cols: Sequence[str]) -> TableSpec:
        """Return a spec matching the given file header. Unknown columns are typed as strings."""
        types = self.types
        for name in types:
            if header_cols.count(name) > 1 or name not in (
                *header_cols,
                *self.optional,
            ):
                raise ValueError(
                    f"The header of {self.file_name} must name {name} exactly once"
                )
        column_defs = [
            f"{col} {types[col]}" if col in types else f"unused_{position} string"
            for position, col in enumerate(header_cols)
        ]
        return replace(self, schema=", ".join(column_defs), keyed_by=self.key)


# The two 1995 columns are strings because they use '?' for missing values.
DISTRICT = TableSpec(
    "district",
    "district_id bigint, district_name string, region string, no_inhabitants bigint, "
    "no_municipalities_1 bigint, no_municipalities_2 bigint, no_municipalities_3 bigint, "
    "no_municipalities_4 bigint, no_cities bigint, ratio_urban_inhabitants double, "
    "avg_salary bigint, unemployment_rate_95 string, unemployment_rate_96 double, "
    "entrepreneurs_per_1000_inhabitants bigint, no_crimes_95 string, no_crimes_96 bigint",
    separator=",",
    titled=False,
)
CLIENT = TableSpec(
    "client", "client_id bigint, district_id bigint, birth_number bigint"
)
ACCOUNT = TableSpec(
    "account", "account_id bigint, district_id bigint, date bigint, frequency string"
)
RELATIONSHIP = TableSpec(
    "relationship", "disp_id bigint, client_id bigint, account_id bigint, type string"
)
CARD = TableSpec("card", "card_id bigint, disp_id bigint, type string, issued string")
LOAN = TableSpec(
    "loan",
    "loan_id bigint, account_id bigint, date bigint, amount double, duration bigint, "
    "payments bigint, status string",
)
# Loaded as 'orderlist', because ORDER is a reserved word in SQL.
ORDER = TableSpec(
    "order",
    "order_id bigint, account_id bigint, bank_to string, account_to bigint, amount double, "
    "k_symbol string",
    separator=",",
    loaded_as="orderlist",
)
TRANS = TableSpec(
    "trans",
    "trans_id bigint, account_id bigint, date bigint, type string, operation string, "
    "amount double, balance double, bank string, memo string",
    optional=("memo",),
)

TABLES = (DISTRICT, CLIENT, ACCOUNT, RELATIONSHIP, CARD, LOAN, ORDER, TRANS)

# The raw text of an export. Files come in chunks, and line 1 of each chunk is a header.
EXPORT_LINES = TableSpec(
    "export_lines",
    "line_id bigint, file_name string, chunk_id bigint, line_no bigint, line string",
)
