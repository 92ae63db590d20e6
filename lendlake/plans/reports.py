"""Reports on clients and their cards.

String keys are grouped without normalization, and null forms its own group. Districts that share a
name are aggregated together. Duplicate client and card rows are counted unless a report states
otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from lendlake.functions.packed_dates import (
    age_group,
    age_in_years,
    birth_gender,
    issue_year,
    packed_year,
)
from lendlake.operators.joins import union_all
from lendlake.session import map_concurrently
from lendlake.sources.bank import Bank, Source, open_bank
from lendlake.sources.scratch import materialize
from lendlake.sources.workspace import Workspace

# Default reference year for computing ages, fixed so that reruns are reproducible.
DEFAULT_YEAR = 2024

REPORTS = "reports"

# Card report name -> (grouping columns, sort columns).
_CARD_REPORTS = {
    "cards_by_gender": (("gender", "type"), ("type", "gender")),
    "cards_by_age_group": (("age_group", "type"), ("age_group", "type")),
    "cards_by_region": (("region", "type"), ("type", "card_count", "region")),
    "card_issuance_trend": (("district_name", "year", "type"), ()),
}
REPORT_NAMES = (
    "top_district_by_clients",
    "clients_by_gender",
    "client_ages",
    *_CARD_REPORTS,
)

# Column renames that align the reports to a common schema for the union.
_UNION_COLUMN_MAPPING = {
    "district_name": "segment",
    "gender": "segment",
    "age_group": "segment",
    "region": "segment",
    "birthyear": "year",
    "customer_count": "value",
    "card_count": "value",
    "age": "value",
}


def _clients_by_district_name(bank: Bank) -> DataFrame:
    return bank.client.join(bank.district, "district_id").select(
        "district_name", "client_id"
    )


def top_district_by_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the district name with the most distinct clients, breaking ties by ascending name."""
    return (
        _clients_by_district_name(open_bank(spark, source))
        .groupBy("district_name")
        .agg(count_distinct("client_id").alias("customer_count"))
        .orderBy(desc("customer_count"), asc_nulls_last("district_name"))
        .limit(1)
    )


def approx_clients_per_district(
    spark: SparkSession, source: Source, relative_error: float = 0.01
) -> DataFrame:
    """Rank all district names by approximate distinct client count.

    Theta sketches shuffle only the smallest client ID hashes per district, which are unaffected by
    duplicates or row order. `relative_error` bounds the relative standard deviation of an estimate.
    The unpartitioned ranking window sorts only one row per district.
    """
    sketch = theta_sketch_agg("client_id", math.ceil(math.log2(relative_error**-2)))
    rank_window = Window.orderBy(
        desc("approx_clients"), asc_nulls_last("district_name")
    )
    return (
        _clients_by_district_name(open_bank(spark, source))
        .groupBy("district_name")
        .agg(theta_sketch_estimate(sketch).alias("approx_clients"))
        .withColumn("district_rank", row_number().over(rank_window))
    )


def clients_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Count client rows by the gender encoded in their birth number."""
    return (
        open_bank(spark, source)
        .client.groupBy(birth_gender(F.col("birth_number")).alias("gender"))
        .agg(count("*").alias("customer_count"))
    )


def client_ages(
    spark: SparkSession, source: Source, current_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the birth year (as a string) and age in calendar years for each client row."""
    birth_number = F.col("birth_number")
    return open_bank(spark, source).client.select(
        "client_id",
        packed_year(birth_number).cast("string").alias("birthyear"),
        age_in_years(birth_number, current_year).alias("age"),
    )


def _join_cards_to_relationships(bank: Bank) -> DataFrame:
    cards = bank.card.withColumn("issue_year", issue_year(F.col("issued")))
    return cards.join(
        bank.relationship.withColumnRenamed("type", "disp_type"), "disp_id"
    )


def _with_cardholder_details(
    cards: DataFrame, bank: Bank, current_year: int
) -> DataFrame:
    birth_number = F.col("birth_number")
    return (
        cards.join(bank.client, "client_id")
        .join(
            bank.district.select("district_id", "district_name", "region"),
            "district_id",
        )
        .withColumn("gender", birth_gender(birth_number))
        .withColumn("age", age_in_years(birth_number, current_year))
        .withColumn("age_group", age_group(F.col("age")))
    )


def card_holders(
    spark: SparkSession, source: Source, current_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the card reports' detail rows: each card with its holder and home district.

    Cards with no matching account relationship, client or district are dropped.
    """
    bank = open_bank(spark, source)
    return _with_cardholder_details(
        _join_cards_to_relationships(bank), bank, current_year
    ).select(
        *(
            "card_id",
            "type",
            "client_id",
            "account_id",
            "disp_type",
            "district_name",
            "region",
        ),
        *("gender", "age", "age_group", "issue_year"),
    )


def _card_counts(bank: Bank, current_year: int) -> DataFrame:
    """Return a pre-aggregated form of `card_holders`, with row counts in the `cards` column.

    Cards are aggregated per client before the client join, so duplicate card and client rows are
    still counted without a many-to-many row explosion.
    """
    cards_per_client = (
        _join_cards_to_relationships(bank)
        .groupBy("client_id", "type", F.col("issue_year").alias("year"))
        .agg(count("*").alias("cards"))
    )
    return _with_cardholder_details(cards_per_client, bank, current_year)


def _build_card_report(name: str, counts: DataFrame) -> DataFrame:
    group_cols, sort_cols = _CARD_REPORTS[name]
    report = counts.groupBy(*group_cols).agg(F.sum("cards").alias("card_count"))
    sort_order = [
        desc(col) if col == "card_count" else asc_nulls_last(col) for col in sort_cols
    ]
    return report.orderBy(sort_order) if sort_order else report


def cards_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Count cards by holder gender and card type, sorted by type."""
    return _build_card_report(
        "cards_by_gender", _card_counts(open_bank(spark, source), DEFAULT_YEAR)
    )


def cards_by_age_group(
    spark: SparkSession, source: Source, current_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count cards by holder age group and card type, sorted by both."""
    return _build_card_report(
        "cards_by_age_group", _card_counts(open_bank(spark, source), current_year)
    )


def cards_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count cards by holder home region and card type, sorted by type, then descending count."""
    return _build_card_report(
        "cards_by_region", _card_counts(open_bank(spark, source), DEFAULT_YEAR)
    )


def card_issuance_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count cards by holder home district, issue year and card type."""
    return _build_card_report(
        "card_issuance_trend", _card_counts(open_bank(spark, source), DEFAULT_YEAR)
    )


def build_card_cube(bank: Bank, current_year: int) -> DataFrame:
    """Materialize a small table of card counts from which the four card reports are rolled up."""
    dimensions = sorted(
        {name for group_cols, _ in _CARD_REPORTS.values() for name in group_cols}
    )
    return materialize(
        _card_counts(bank, current_year)
        .groupBy(dimensions)
        .agg(F.sum("cards").alias("cards"))
    )


def write_reports(
    bank: Bank, workspace: Workspace, current_year: int, cube: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Overwrite the seven CSV reports in the workspace and return them keyed by name.

    The card join runs at most once. To skip it, pass the `build_card_cube` result for the same
    bank and year as `cube`.
    """
    spark = workspace.spark
    if cube is None:
        cube = build_card_cube(bank, current_year)
    reports = {
        "top_district_by_clients": top_district_by_clients(spark, bank),
        "clients_by_gender": clients_by_gender(spark, bank),
        "client_ages": client_ages(spark, bank, current_year),
        **{name: _build_card_report(name, cube) for name in _CARD_REPORTS},
    }
    map_concurrently(
        spark, lambda name: workspace.write_csv(REPORTS, name, reports[name]), reports
    )
    return reports


def run_customer_card_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    current_year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Write all seven reports and return their union, with each row tagged by report name."""
    reports = write_reports(
        open_bank(spark, source), Workspace(spark, output_dir), current_year
    )
    combined = union_all(
        report.withColumnsRenamed(_UNION_COLUMN_MAPPING).withColumn("report", lit(name))
        for name, report in reports.items()
    )
    return combined.selectExpr(
        "report", "segment", "client_id", "int(year) AS year", "type", "value"
    )
