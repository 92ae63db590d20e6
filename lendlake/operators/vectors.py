"""Feature scaling and PCA for array or vector columns, using Spark ML.

Each fitted transformation can be applied to other data, such as a test set. Scaling preserves the
column type, while projection returns arrays.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import (
    PCA,
    MinMaxScaler,
    PCAModel,
    StandardScaler,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

NUM_COMPONENTS = 2

Transformation = Callable[[DataFrame], DataFrame]
Scaler = type[StandardScaler] | type[MinMaxScaler]

_IN, _OUT = "_vector", "_transformed"


def _is_vector_column(rows: DataFrame, features: str) -> bool:
    return isinstance(rows.select(features).schema[0].dataType, VectorUDT)


def _with_vector(rows: DataFrame, features: str) -> DataFrame:
    vector = (
        col(features)
        if _is_vector_column(rows, features)
        else array_to_vector(features)
    )
    return rows.withColumn(_IN, vector)


def _apply(model: Transformer, rows: DataFrame, features: str) -> DataFrame:
    transformed_df = model.transform(_with_vector(rows, features))
    result = col(_OUT) if _is_vector_column(rows, features) else vector_to_array(_OUT)
    return transformed_df.withColumn(features, result).drop(_IN, _OUT)


def get_feature_count(rows: DataFrame, features: str) -> int:
    """Return the length of the feature arrays or vectors, or 0 if `rows` is empty."""
    first_row = rows.select(features).first()
    return len(first_row[0]) if first_row else 0


def to_compressed_vectors(
    rows: DataFrame, features: str, num_features: int
) -> DataFrame:
    """Convert arrays of length `num_features` to Spark ML vectors, sparse if mostly zeros.

    Compression costs several times as much as scaling, so vector columns are returned unchanged.
    """
    if _is_vector_column(rows, features):
        return rows
    size_hint = VectorSizeHint(
        inputCol=features, size=num_features, handleInvalid="optimistic"
    )
    vectors_df = size_hint.transform(
        rows.withColumn(features, array_to_vector(features))
    )
    return _apply(
        VectorAssembler(inputCols=[_IN], outputCol=_OUT), vectors_df, features
    )


def fit_scaler(scaler: Scaler, rows: DataFrame, features: str) -> Transformation:
    """Fit a scaler on `rows` and return a function that applies it to a DataFrame.

    `StandardScaler` divides by the sample standard deviation without centring, and maps constant
    features to 0. `MinMaxScaler` rescales to [0, 1] and maps constant features to 0.5. Returns the
    identity function if `rows` is empty.
    """
    if rows.isEmpty():
        return lambda df: df
    model = scaler(inputCol=_IN, outputCol=_OUT).fit(_with_vector(rows, features))
    return lambda df: _apply(model, df, features)


@dataclass(frozen=True)
class PrincipalComponents:
    """The leading eigenvectors of a sample covariance matrix.

    For reproducibility, each is oriented so that its largest-magnitude entry is positive.
    """

    model: PCAModel
    features: str
    total_variance: float

    @classmethod
    def fit(
        cls, rows: DataFrame, features: str, num_components: int = NUM_COMPONENTS
    ) -> PrincipalComponents | None:
        """Fit PCA on `rows`. Return None for fewer than two rows, where covariance is undefined.

        The data is centred first. Otherwise Spark treats mostly-zero vectors as sparse and
        subtracts the means afterwards, causing catastrophic cancellation for features with a large
        mean and low variance.
        """
        if len(rows.select(lit(1)).take(2)) < 2:
            return None
        vectors_df = _with_vector(rows, features).select(_IN)
        scaler = StandardScaler(
            withMean=True, withStd=False, inputCol=_IN, outputCol=_OUT
        )
        scaler_model = scaler.fit(vectors_df)
        centred_df = scaler_model.transform(vectors_df).select(col(_OUT).alias(_IN))
        model = PCA(k=num_components, inputCol=_IN, outputCol=_OUT).fit(centred_df)
        return cls(model, features, float(np.square(scaler_model.std.toArray()).sum()))

    @property
    def loadings(self) -> np.ndarray:
        """The loadings matrix, with one row per component and one column per feature."""
        return self.model.pc.toArray().T * self._signs()[:, None]

    @property
    def variances(self) -> np.ndarray:
        """The explained variance (eigenvalue) of each component."""
        return (
            np.nan_to_num(self.model.explainedVariance.toArray()) * self.total_variance
        )

    def project(self, rows: DataFrame) -> DataFrame:
        """Replace the features with their projection onto the components, without centring."""
        features_col = col(self.features)
        if _is_vector_column(rows, self.features):
            # Spark sums sparse dot products in a different order, which would change the rounding.
            rows = rows.withColumn(self.features, vector_to_array(features_col))
        scores = [
            features_col[index] * float(sign)
            for index, sign in enumerate(self._signs())
        ]
        return _apply(self.model, rows, self.features).withColumn(
            self.features, array(*scores)
        )

    def _signs(self) -> np.ndarray:
        return np.sign(
            [axis[np.abs(axis).argmax()] for axis in self.model.pc.toArray().T]
        )


def fit_projection(rows: DataFrame, features: str) -> Transformation:
    """Fit PCA and return a projection function, which outputs zeros if `rows` has under 2 rows."""
    components = PrincipalComponents.fit(rows, features)
    zero_vector = lit([0.0] * NUM_COMPONENTS)
    return (
        components.project
        if components
        else lambda df: df.withColumn(features, zero_vector)
    )
