"""Class balancing (undersampling, oversampling, SMOTE) and storage for the four training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, xxhash64
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from lendlake.operators.encoding import FEATURES, NullPolicy, Vocabulary
from lendlake.operators.joins import union_all
from lendlake.operators.neighbours import POINTS_PER_CELL, find_nearest_neighbours
from lendlake.operators.numbering import repeat_rows
from lendlake.operators.resampling import LabelledRows, oversample, smote, undersample
from lendlake.plans.features import LABEL, ROW_KEY
from lendlake.plans.model_frame import (
    LABEL_COLUMN,
    VOCABULARIES,
    ModelFrame,
    get_flat_column_names,
    flatten,
)
from lendlake.session import map_concurrently
from lendlake.sources.bank import Source
from lendlake.sources.scratch import checkpoint_rows
from lendlake.sources.workspace import Workspace

RESAMPLING_SEED = 42

# The approximate search uses cells one eighth the size of the exact search's, and only probes
# other cells within this fraction of a row's search radius.
APPROXIMATE_POINTS_PER_CELL = POINTS_PER_CELL // 8
APPROXIMATE_REACH = 0.5

# Duplicates of a row in a stored set are only reshuffled if their count exceeds this threshold.
MAX_IN_PLACE_COPIES = 100

TRAINING_SETS = "training_sets"
MAIN_SET = "final_dataframe"
UNDERSAMPLED_SET = "rus"
OVERSAMPLED_SET = "ros"
SYNTHETIC_SET = "rsm"
RESAMPLERS = {
    UNDERSAMPLED_SET: undersample,
    OVERSAMPLED_SET: oversample,
    SYNTHETIC_SET: smote,
}
SET_NAMES = (MAIN_SET, *RESAMPLERS)


def undersample_majority(
    spark: SparkSession, source: Source, seed: int = RESAMPLING_SEED
) -> DataFrame:
    """Balance the model frame by randomly undersampling the majority class."""
    return undersample(ModelFrame.build(spark, source).labelled(), seed)


def oversample_minority(
    spark: SparkSession, source: Source, seed: int = RESAMPLING_SEED
) -> DataFrame:
    """Balance the model frame by randomly duplicating minority class rows."""
    resampled_df = oversample(ModelFrame.build(spark, source).labelled(), seed)
    return resampled_df.select(*ROW_KEY, "copy_no", LABEL, FEATURES)


def smote_rebalance(
    spark: SparkSession, source: Source, seed: int = RESAMPLING_SEED, reach: float = 1.0
) -> DataFrame:
    """Balance the model frame with SMOTE, interpolating between minority rows and neighbours."""
    resampled_df = smote(ModelFrame.build(spark, source).labelled(), seed, reach=reach)
    neighbour_cols = [f"neighbour_{name}" for name in ROW_KEY]
    return resampled_df.select(
        *ROW_KEY, "synthetic_no", *neighbour_cols, "gap", LABEL, FEATURES
    )


def minority_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact five nearest same-class neighbours of each minority class row."""
    minority_df = ModelFrame.build(spark, source).labelled().minority
    return find_nearest_neighbours(minority_df, ROW_KEY, FEATURES)


def approx_minority_neighbours(
    spark: SparkSession, source: Source, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Return five approximate nearest same-class neighbours of each minority class row.

    Uses far fewer comparisons than the exact search. Reported distances are exact, and each is at
    most 1 / `reach` times the distance to the true neighbour of the same rank.
    """
    minority_df = ModelFrame.build(spark, source).labelled().minority
    return find_nearest_neighbours(
        minority_df,
        ROW_KEY,
        FEATURES,
        reach=reach,
        points_per_cell=APPROXIMATE_POINTS_PER_CELL,
    )


class TrainingSets:
    """A workspace's four training sets, stored as labelled CSV with a shared header and no IDs."""

    def __init__(self, workspace: Workspace, vocabulary: Vocabulary) -> None:
        self._workspace = workspace
        self._vocabulary = vocabulary
        self.columns = get_flat_column_names(vocabulary)

    @classmethod
    def open(cls, workspace: Workspace) -> TrainingSets:
        vocabulary_dir = workspace.path(VOCABULARIES, TRAINING_SETS)
        return cls(workspace, Vocabulary.load(workspace.spark, vocabulary_dir))

    @classmethod
    def begin(cls, workspace: Workspace, vocabulary: Vocabulary) -> TrainingSets:
        """Overwrite the vocabulary. Sets with a stale header cannot be read until rewritten."""
        vocabulary.save(workspace.path(VOCABULARIES, TRAINING_SETS))
        return cls(workspace, vocabulary)

    @classmethod
    def write(
        cls,
        source: Source | ModelFrame,
        workspace: Workspace,
        seed: int,
        match_amounts: bool = True,
        nulls: NullPolicy = "zero",
    ) -> TrainingSets:
        """Overwrite all four training sets and their vocabulary.

        `source` is a model frame, or the source tables to build it from once with `match_amounts`.
        """
        if isinstance(source, ModelFrame):
            frame = source
        else:
            frame = ModelFrame.build(workspace.spark, source, match_amounts)
        sets = cls.begin(workspace, frame.vocabulary)
        data = frame.labelled(nulls=nulls)
        map_concurrently(
            workspace.spark, lambda name: sets.write_set(name, data, seed), SET_NAMES
        )
        return sets

    def write_set(self, name: str, data: LabelledRows, seed: int) -> None:
        """Overwrite one training set with `data`, applying the resampler for `name`, if any.

        Nearly all indicator values are 0. They are passed to the writer as nulls with a
        preformatted `nullValue`, which avoids formatting each zero individually.
        """
        df = data.rows if name == MAIN_SET else RESAMPLERS[name](data, seed)
        indicator_type, zero_literal = (
            ("double", "0.0") if name == SYNTHETIC_SET else ("int", "0")
        )
        flat_df = flatten(df, self._vocabulary, indicator_type, zeros=False)
        self._workspace.write_csv(TRAINING_SETS, name, flat_df, nullValue=zero_literal)

    def read_flat(self, name: str) -> DataFrame:
        """Read a training set as flat columns. Fails if a file does not have the shared header."""
        fields = [
            StructField(
                column, IntegerType() if column == LABEL_COLUMN else DoubleType()
            )
            for column in self.columns
        ]
        return self._workspace.read_csv(
            TRAINING_SETS,
            name,
            StructType(fields),
            mode="FAILFAST",
            maxColumns=len(fields) + 1,
        )

    def read(self, name: str) -> LabelledRows:
        """Read a training set as labelled feature vectors, checkpointed to avoid reparsing.

        The files have no IDs, so each row is keyed by its content hash and its number among its
        duplicates. This key is independent of file splits, and duplicates still get independent
        random draws.
        """
        aliases = [
            LABEL if column == LABEL_COLUMN else f"_{index}"
            for index, column in enumerate(self.columns)
        ]
        vector_expr = (
            f"array({', '.join(col for col in aliases if col != LABEL)}) AS {FEATURES}"
        )
        counts_df = (
            self.read_flat(name)
            .toDF(*aliases)
            .selectExpr(LABEL, vector_expr)
            .groupBy(LABEL, FEATURES)
            .count()
            .withColumn("content", xxhash64(FEATURES, LABEL))
        )
        df = repeat_rows(
            counts_df, "count", "copy_no", in_place=MAX_IN_PLACE_COPIES
        ).drop("count")
        return LabelledRows(
            checkpoint_rows(df), ("content", "copy_no"), LABEL, FEATURES
        )


def build_training_sets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = RESAMPLING_SEED,
    match_amounts: bool = True,
    nulls: NullPolicy = "zero",
) -> DataFrame:
    """Write the model frame and three resampled versions, then read back their class counts."""
    sets = TrainingSets.write(
        source, Workspace(spark, output_dir), seed, match_amounts, nulls
    )
    labels_df = union_all(
        sets.read_flat(name).select(lit(name), LABEL_COLUMN).toDF("dataset", LABEL)
        for name in SET_NAMES
    )
    return (
        labels_df.groupBy("dataset", LABEL)
        .agg(count("*").alias("row_count"))
        .withColumn("feature_count", lit(len(sets.columns) - 1))
    )
