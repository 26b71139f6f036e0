"""The seven regression estimators, and serialisation of fitted models to array columns."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from tapcast.domain import SEED
from tapcast.models.network import Network, MLPRegressor
from tapcast.models.trees import (
    BoostingRegressor,
    ForestRegressor,
    BoostingDataset,
    Sample,
    Trees,
)

# Singular values of the standardised features below this fraction of the largest are treated as zero. The default
# gives ordinary least squares. Rain sums equal sums of rain lags on all but a few imputed rows, and a coefficient
# fitted to one such row can blow up on the next; setting a job's `collinearity` to about 1e-3 prevents that.
COLLINEARITY_TOLERANCE = 1e-10

# A feature whose standard deviation is below this fraction of its mean is constant up to floating-point noise.
_NOISE_TOLERANCE = 1e-10

# Minimum gain, on a standardised target, required to split a node of a boosted tree.
_MIN_GAIN = 1e-9


class LinearModel(NamedTuple):
    """A fitted linear model with no intercept."""

    coefficients: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the features for each row."""
        return x @ self.coefficients


class LeastSquaresRegressor(NamedTuple):
    """Least squares with an optional per-row ridge penalty. Collinear features get the minimum-norm solution."""

    weight_decay: float = 0.0
    collinearity: float = COLLINEARITY_TOLERANCE

    def fit(self, r_factor: np.ndarray, n_rows: int) -> LinearModel:
        """Fit from the QR factor R of `n_rows` centred rows, with the feature columns first and the target last."""
        x, y = r_factor[:, :-1], r_factor[:, -1]
        penalty = np.sqrt(self.weight_decay * n_rows) * np.eye(x.shape[1])
        return LinearModel(
            np.linalg.lstsq(
                np.vstack([x, penalty]), np.pad(y, (0, x.shape[1])), self.collinearity
            )[0]
        )


ESTIMATORS = {
    "linear": LeastSquaresRegressor(),
    "forest": ForestRegressor(),
    "extra_trees": ForestRegressor(extra_random=True),
    "boosting": BoostingRegressor(trees=100, max_depth=3, rate=0.1, min_gain=_MIN_GAIN),
    "deep_boosting": BoostingRegressor(
        trees=100, max_depth=6, rate=0.3, min_gain=_MIN_GAIN, l2=1.0
    ),
    "symmetric_boosting": BoostingRegressor(
        trees=100, max_depth=6, rate=0.1, min_gain=_MIN_GAIN, l2=3.0, row_share=0.8
    ),
    "neural": MLPRegressor(hidden=[100], passes=500, rate=0.01),
}
FOREST_LEARNERS = tuple(
    name
    for name, estimator in ESTIMATORS.items()
    if isinstance(estimator, ForestRegressor)
)

# Serialised model schema: input and target statistics, then the arrays of a `LinearModel`, `Trees` or `Network`.
MODEL_ARRAY_DTYPES = {
    **{
        "columns": "int32",
        "centre": "float64",
        "scale": "float64",
        "target": "float64",
    },
    **{
        "coefficients": "float64",
        "feature": "int16",
        "value": "float32",
        "sizes": "int32",
        "parameters": "float32",
    },
}
MODEL_TYPE = pa.struct(
    {
        name: pa.list_(pa.type_for_alias(dtype))
        for name, dtype in MODEL_ARRAY_DTYPES.items()
    }
)


class FitOptions(NamedTuple):
    """Training options shared by all fits in a job. By default, forests grow until their leaves are pure."""

    seed: int = SEED
    max_depth: int | None = None
    min_leaf: int = 1
    collinearity: float = COLLINEARITY_TOLERANCE
    forest_trees: int = 100

    def settings(self, learner: str) -> dict[str, Any]:
        """Return the hyperparameter overrides that apply to `learner`."""
        if learner in FOREST_LEARNERS:
            return {"max_depth": self.max_depth, "min_leaf": self.min_leaf}
        return {"collinearity": self.collinearity} if learner == "linear" else {}


class InputFeatures(NamedTuple):
    """Column indices of a model's features, with their training means and standard deviations."""

    columns: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def standardised(self, x: np.ndarray) -> np.ndarray:
        """Select and standardise the features, imputing missing values with the training mean."""
        return np.nan_to_num((x[:, self.columns] - self.centre) / self.scale)


class Model(NamedTuple):
    """A model fitted on standardised data. `target` holds the target's mean, standard deviation and clip bounds."""

    inputs: InputFeatures
    core: LinearModel | Trees | Network
    target: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return a finite prediction for each row of the full feature matrix."""
        mean, std, lower, upper = self.target
        features = self.inputs.standardised(x)
        features = (
            features
            if isinstance(self.core, LinearModel)
            else features.astype(np.float32, order="C")
        )
        return np.clip(mean + std * self.core.predict(features), lower, upper)

    def to_row(self) -> pa.StructArray:
        """Serialise the model to a single row of `MODEL_TYPE`."""
        arrays = {"target": self.target, **self.inputs._asdict(), **self.core._asdict()}
        return pa.array(
            [
                {
                    name: values.astype(MODEL_ARRAY_DTYPES[name])
                    for name, values in arrays.items()
                }
            ],
            MODEL_TYPE,
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Model":
        """Deserialise a model written by `to_row`."""
        arrays = {
            name: row[name].values.to_numpy()
            for name in MODEL_ARRAY_DTYPES
            if row[name].is_valid
        }
        core_type = next(
            candidate
            for candidate in (LinearModel, Trees, Network)
            if candidate._fields[0] in arrays
        )
        inputs, core = (
            type_(*(arrays[field] for field in type_._fields))
            for type_ in (InputFeatures, core_type)
        )
        return cls(inputs, core, arrays["target"])


class TrainingSet:
    """Training data shared across fits. The full matrix is standardised, sorted and QR-factorised at most once."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self._n_columns, self._y = x.shape[1], y
        self._inputs = _select_usable_features(x)
        self._values = self._inputs.standardised(x)

    def fit(
        self,
        learner: str,
        rng: np.random.Generator,
        columns: Sequence[int] | None = None,
        settings: Mapping[str, Any] | None = None,
    ) -> tuple[Model, np.ndarray]:
        """Fit a model on `columns` (all by default), skipping any that are constant or entirely missing.

        Also returns each column's importance as its reduction in squared error, which only forests compute.
        """
        return next(self.fit_alike(learner, [(self, rng, columns)], settings))

    @staticmethod
    def fit_alike(
        learner: str,
        requests: Sequence[
            tuple["TrainingSet", np.random.Generator, Sequence[int] | None]
        ],
        settings: Mapping[str, Any] | None = None,
    ) -> Iterator[tuple[Model, np.ndarray]]:
        """Return the result of `fit` for each (training set, rng, columns). Boosted models are trained in batches."""
        estimator, boosted_trees = ESTIMATORS[learner]._replace(**settings or {}), {}
        fits = [(data, data._used(columns), rng) for data, rng, columns in requests]
        if isinstance(estimator, BoostingRegressor):
            datasets = {
                i: data._problem(cols, rng)
                for i, (data, cols, rng) in enumerate(fits)
                if data._varies(cols)
            }
            boosted_trees = estimator.fit_each(datasets)
        return (
            data._model(estimator, cols, rng, boosted_trees.get(i))
            for i, (data, cols, rng) in enumerate(fits)
        )

    def _used(self, columns: Sequence[int] | None) -> np.ndarray:
        return np.flatnonzero(
            np.isin(
                self._inputs.columns,
                range(self._n_columns) if columns is None else columns,
            )
        )

    def _varies(self, cols: np.ndarray) -> bool:
        return len(cols) > 0 and self._y.min() != self._y.max()

    def _compact(self, cols: np.ndarray) -> np.ndarray:
        return self._values[:, cols].astype(np.float32, order="C")

    def _problem(self, cols: np.ndarray, rng: np.random.Generator) -> BoostingDataset:
        return BoostingDataset(
            self._compact(cols), self._sorted.only(cols), self._target, rng
        )

    def _model(
        self,
        estimator: tuple,
        cols: np.ndarray,
        rng: np.random.Generator,
        boosted_trees: Trees | None,
    ) -> tuple[Model, np.ndarray]:
        y, clip_bounds = self._y, (-np.inf, np.inf)
        inputs = InputFeatures(*(field[cols] for field in self._inputs))
        importance = np.zeros(self._n_columns)
        if not self._varies(cols):
            return (
                Model(
                    inputs,
                    LinearModel(np.zeros(len(cols))),
                    np.array([y.mean(), 0.0, y.min(), y.max()]),
                ),
                importance,
            )

        if isinstance(estimator, LeastSquaresRegressor):
            core = estimator.fit(self._factor[:, [*cols, -1]], len(y))
        elif isinstance(estimator, ForestRegressor):
            core, gains = estimator.fit(self._sorted.only(cols), self._target, rng)
            importance[inputs.columns], clip_bounds = gains, (y.min(), y.max())
        elif isinstance(estimator, BoostingRegressor):
            core = boosted_trees
        else:
            core = estimator.fit(self._compact(cols), self._target, rng)
        return (
            Model(inputs, core, np.array([y.mean(), y.std(), *clip_bounds])),
            importance,
        )

    @cached_property
    def _target(self) -> np.ndarray:
        return (self._y - self._y.mean()) / self._y.std()

    @cached_property
    def _sorted(self) -> Sample:
        return Sample.of(self._values.astype(np.float32))

    @cached_property
    def _factor(self) -> np.ndarray:
        return np.linalg.qr(np.column_stack([self._values, self._target]), mode="r")


def _select_usable_features(x: np.ndarray) -> InputFeatures:
    columns = np.flatnonzero(~np.isnan(x).all(axis=0))
    mean = np.nanmean(x[:, columns], axis=0)
    std = np.nanstd(x[:, columns], axis=0)
    has_variance = std > _NOISE_TOLERANCE * np.abs(mean)
    return InputFeatures(columns[has_variance], mean[has_variance], std[has_variance])
