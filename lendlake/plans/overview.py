"""Run SQL statements, such as the client overview, against the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.bank import Bank, Source, open_bank
from lendlake.sources.schemas import TABLES
from lendlake.sources.workspace import TABLE_FOLDER, Workspace

# Each table is aggregated to one row per account or relationship before joining, to avoid fan-out.
CLIENT_OVERVIEW_SQL = """
WITH loans AS (
    SELECT account_id, count(*) AS loans, count_if(status IN ('B', 'D')) AS defaults,
           sum(CAST(amount AS DECIMAL(28, 6))) AS lent
    FROM (SELECT DISTINCT loan_id, account_id, amount, status FROM loan) GROUP BY account_id
), orders AS (
    SELECT account_id, count(DISTINCT order_id) AS orders FROM orderlist GROUP BY account_id
), movements AS (
    SELECT account_id, count(DISTINCT trans_id) AS movements, min(balance) AS lowest
    FROM trans GROUP BY account_id
), holdings AS (
    SELECT client_id, count(*) AS accounts, sum(loans) AS loans, sum(defaults) AS defaults,
           sum(lent) AS lent, sum(orders) AS orders, sum(movements) AS movements,
           min(lowest) AS lowest
    FROM (SELECT DISTINCT client_id, account_id FROM relationship)
    LEFT SEMI JOIN account USING (account_id)
    LEFT JOIN loans USING (account_id)
    LEFT JOIN orders USING (account_id)
    LEFT JOIN movements USING (account_id)
    GROUP BY client_id
), cards AS (
    SELECT client_id, sum(cards) AS cards
    FROM (SELECT DISTINCT client_id, disp_id FROM relationship)
    JOIN (SELECT disp_id, count(DISTINCT card_id) AS cards FROM card GROUP BY disp_id)
        USING (disp_id)
    GROUP BY client_id
)
SELECT client_id, region,
       zeroifnull(accounts) AS account_count,
       zeroifnull(cards) AS card_count,
       zeroifnull(loans) AS loan_count,
       zeroifnull(defaults) AS default_count,
       double(round(zeroifnull(lent), 2)) AS loan_total,
       zeroifnull(orders) AS order_count,
       zeroifnull(movements) AS trans_count,
       lowest AS min_balance
FROM (SELECT client_id, min(district_id) AS district_id FROM client GROUP BY client_id)
LEFT JOIN district USING (district_id)
LEFT JOIN holdings USING (client_id)
LEFT JOIN cards USING (client_id)
"""


def sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a Spark SQL statement on the tables district, client, orderlist and so on."""
    open_bank(spark, source).create_views()
    return spark.sql(statement)


def sql_client_overview(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    statement: str | None = None,
) -> DataFrame:
    """Write the eight tables unchanged, overwriting existing ones, and run a statement on them.

    The default statement returns each client's home region and, across their accounts, the card,
    loan, default, order and transaction counts, total loan amount and minimum balance. A shared
    account counts fully for each holder, and re-sent duplicates count once.
    """
    bank = open_bank(spark, source)
    workspace = Workspace(spark, output_dir)
    workspace.write_tables(
        {(TABLE_FOLDER, spec.loaded_name): bank.table(spec) for spec in TABLES}
    )
    return sql(spark, Bank.from_workspace(workspace), statement or CLIENT_OVERVIEW_SQL)
