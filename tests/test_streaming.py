"""Test that live tables match batch results despite out-of-order data, restarts and crashes."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendlake import Bank
from lendlake.plans.deliveries import IncrementalAccountSummaries
from lendlake.plans.features import loan_feature_table
from lendlake.plans.scoring import RiskModel
from lendlake.sources.schemas import EXPORT_LINES, LOAN
from lendlake.sources.upsert_table import UpsertTable
from lendlake.sources.workspace import Workspace
from lendlake.streaming.follow import update_live_table
from lendlake.streaming.transactions import monthly_cash_flow, deduplicate_locally
from tests.books import HUGE_IDS, to_arrow_table
from tests.support import (
    LARGE_SCALE_PLANS,
    area_under_roc,
    assert_same_rows,
    expected_table,
    get_final_plan,
    session_settings,
)


class StreamHarness:
    """Write files to a source directory and run the stream that updates a live table from it."""

    def __init__(self, spark, data_dir: str, table_name: str, base_dir: Path) -> None:
        self.arrivals = base_dir / "arrivals"
        self.output = base_dir / "output"
        self.arrivals.mkdir()
        self._arguments = (
            spark,
            data_dir,
            table_name,
            str(self.arrivals),
            str(self.output),
        )

    def deliver(self, *batches: pa.Table) -> None:
        for batch in batches:
            pq.write_table(
                batch, self.arrivals / f"{len(list(self.arrivals.iterdir()))}.parquet"
            )

    def catch_up(self):
        return update_live_table(*self._arguments, files_per_batch=1)

    def crash(self, *, after_upsert: bool) -> None:
        """Start the stream and fail its next micro-batch before Spark commits it."""
        original_upsert = UpsertTable.upsert

        def failing_upsert(*args) -> None:
            if after_upsert:
                original_upsert(*args)
            raise OSError("made-up crash")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(UpsertTable, "upsert", failing_upsert)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                self.catch_up()

    def rough_ride(self, first_batch: pa.Table, *remaining_batches: pa.Table):
        self.deliver(first_batch)
        self.catch_up()
        self.deliver(*remaining_batches)
        self.crash(after_upsert=False)
        self.crash(after_upsert=True)
        self.catch_up()
        return self.catch_up()


def shuffled_parts(
    data_dir: str, table_name: str, num_batches: int = 3
) -> list[pa.Table]:
    table = pq.read_table(f"{data_dir}/bank_{table_name}.parquet")
    shuffled_indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
    return [
        table.take(shuffled_indices[offset::num_batches])
        for offset in range(num_batches)
    ]


@pytest.mark.parametrize(
    ("table", "arriving", "statement"),
    [
        ("account_summaries", "trans", "account_trans_rollup"),
        ("card_issuance_trend", "card", "card_issuance_trend"),
    ],
)
def test_live_table_matches_batch_result(
    spark, awkward_books, tmp_path, table, arriving, statement
):
    harness = StreamHarness(spark, awkward_books, table, tmp_path)
    result_df = harness.rough_ride(*shuffled_parts(awkward_books, arriving))
    assert_same_rows(result_df, expected_table(awkward_books, statement))


def reference_cash_flow(data_dir: str) -> list[tuple]:
    def load_rows_by_id(table_name: str) -> dict:
        rows = pq.read_table(f"{data_dir}/bank_{table_name}.parquet").to_pylist()
        return {row[f"{table_name}_id"]: row for row in rows}

    accounts = load_rows_by_id("account")
    districts = load_rows_by_id("district")
    totals = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for row in load_rows_by_id("trans").values():
        yymmdd = str(row["date"]).zfill(6)
        is_valid = yymmdd.isdigit() and len(yymmdd) == 6 and "01" <= yymmdd[2:4] <= "12"
        district = districts.get(
            accounts.get(row["account_id"], {}).get("district_id"), {}
        )
        group = totals[
            f"19{yymmdd[:2]}-{yymmdd[2:4]}" if is_valid else None,
            district.get("region"),
        ]
        group[0] += 1
        group[1 if str(row["type"]).upper() == "PRIJEM" else 2] += Decimal(
            str(row["amount"] or 0)
        )
    return [
        (*key, count, *map(float, amounts)) for key, (count, *amounts) in totals.items()
    ]


def test_cash_flow_deduplicates_late_transactions(spark, awkward_books, tmp_path):
    harness = StreamHarness(spark, awkward_books, "monthly_cash_flow", tmp_path)
    batches = shuffled_parts(awkward_books, "trans")
    original_conf = spark.conf.getAll
    assert_same_rows(
        harness.rough_ride(*batches, batches[0]), reference_cash_flow(awkward_books)
    )
    assert spark.conf.getAll == original_conf


def test_local_deduplication_reduces_rows_and_preserves_distinct_keys(spark):
    key_expr = f"if(id % 3 = 0, {HUGE_IDS[0]}, nullif({HUGE_IDS[0]} + id % 50, {HUGE_IDS[1]})) AS k"
    df = spark.range(90_000, numPartitions=2).selectExpr(key_expr)
    deduplicated_df = deduplicate_locally(df, "k")
    assert deduplicated_df.count() <= 10 * 51
    assert_same_rows(deduplicated_df.distinct(), df.distinct())


def test_upsert_keeps_highest_line_id_regardless_of_arrival_order(
    spark, empty_books, tmp_path
):
    def make_batch(
        lines_by_id: dict[int, str | None], file_name: str = "trans.csv"
    ) -> pa.Table:
        rows = [
            (line_id, file_name, 1, line_id, text)
            for line_id, text in lines_by_id.items()
        ]
        return to_arrow_table(EXPORT_LINES, rows)

    # Both the valid and the malformed lines are synthetic test data.
    harness = StreamHarness(spark, empty_books, "trans", tmp_path)
    result_df = harness.rough_ride(
        make_batch({9: "1;;930101;;;2.50;;;", 4: "2;5;;;;;;;", 5: "cut;"}),
        make_batch({2: '1;5;930101;"PRIJEM";;1.00;;;"older"', 1: "3;;;;;;;;", 6: None}),
        make_batch({12: "2;6;;;;;;;", 11: "2;5;;;;;;;"}),
        make_batch({20: "1;2;3"}, "client.csv"),
    )
    assert_same_rows(
        result_df.select(
            "trans_id", "account_id", "amount", "memo", "line_id", "times_seen"
        ),
        [(1, None, 2.5, None, 9, 2), (2, 6, None, None, 12, 3)],
    )
    quarantine_df = spark.read.parquet(
        str(harness.output / "quarantine" / "trans_stream")
    )
    assert_same_rows(
        quarantine_df.select("line_id", "reason"), [(5, "field_count"), (6, "blank")]
    )


def test_streamed_loans_are_scored_with_saved_model(spark, awkward_books, tmp_path):
    harness = StreamHarness(spark, awkward_books, "loan_scores", tmp_path)
    batches = shuffled_parts(awkward_books, "loan")
    harness.deliver(batches[0], pa.concat_tables([batches[1], batches[1]]))
    harness.crash(after_upsert=True)
    mtimes = {
        path: path.stat().st_mtime_ns for path in (harness.output / "models").rglob("*")
    }
    harness.deliver(
        batches[2],
        batches[0],
        to_arrow_table(LOAN, [(77, 1001, 930101, 5.0, 12, 1, "A")]),
    )
    result_df = harness.catch_up()
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in (harness.output / "models").rglob("*")
    }

    model = RiskModel.load(spark, str(harness.output / "models" / "arriving_loans"))
    expected_df = model.score(loan_feature_table(spark, awkward_books))
    assert_same_rows(
        result_df.where("loan_id != 77").select(expected_df.columns), expected_df
    )
    loans_df = Bank.from_folder(spark, awkward_books).loan
    train_ids_df = loans_df.where(
        "date < 980101 AND status IN ('A', 'B', 'C', 'D')"
    ).select("loan_id")
    assert_same_rows(result_df.where("in_training").select("loan_id"), train_ids_df)


def test_scores_meet_auc_threshold_on_holdout_loans(spark, large_books, tmp_path):
    harness = StreamHarness(spark, large_books, "loan_scores", tmp_path)
    harness.deliver(*shuffled_parts(large_books, "loan", 2))
    scores_pdf = (
        harness.catch_up()
        .toPandas()
        .merge(expected_table(large_books, "labelled_loans").to_pandas())
    )
    assert (scores_pdf.prediction == (scores_pdf.probability > 0.5)).all()
    holdout_pdf = scores_pdf[~scores_pdf.in_training & scores_pdf.defaulter.notna()]
    assert area_under_roc(holdout_pdf.defaulter, holdout_pdf.probability) >= 0.8


def test_merge_is_idempotent_for_out_of_order_deliveries(
    spark, awkward_books, tmp_path
):
    batches = dict(enumerate(shuffled_parts(awkward_books, "trans", 4), start=1))
    applied = [
        IncrementalAccountSummaries(Workspace(spark, tmp_path)).merge(
            spark.createDataFrame(batches[batch_id]), batch_id
        )
        for batch_id in (2, 4, 2, 1, 3, 4)
    ]
    assert applied == [True, True, False, True, True, False]

    result_df = IncrementalAccountSummaries(Workspace(spark, tmp_path)).read()
    delivery_cols = ("first_delivery", "last_delivery")
    assert_same_rows(
        result_df.drop(*delivery_cols),
        expected_table(awkward_books, "account_trans_rollup"),
    )
    for account_id, first, last in result_df.select(
        "account_id", *delivery_cols
    ).collect():
        batch_ids = [
            batch_id
            for batch_id, batch in batches.items()
            if account_id in batch["account_id"].to_pylist()
        ]
        assert (first, last) == (batch_ids[0], batch_ids[-1])


def test_broadcast_semi_join_filters_accounts_before_shuffle(
    spark, small_books, tmp_path
):
    bank = Bank.from_folder(spark, small_books)
    live_table = monthly_cash_flow(bank.trans, bank, Workspace(spark, tmp_path))
    with session_settings(spark, LARGE_SCALE_PLANS):
        plan = get_final_plan(live_table.changes(live_table.stream, 0))
    [join_to_scan_plan] = re.findall(
        r"(?s)BroadcastHashJoin[^\n]*LeftSemi.*?FileScan[^\n]*", plan
    )
    assert "district_id" in join_to_scan_plan and "Exchange" not in join_to_scan_plan
