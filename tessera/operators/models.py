"""Model fitting and scoring on MLlib, with encoders saved alongside the model.

A fit returns a :class:`ModelFit`: the fitted encoder pipeline, the fitted
estimator and the names of the vector slots.  Its ``pipeline`` is a single
``PipelineModel`` that can be saved and later reloaded to score new rows
without refitting anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import is_valid_number
from tessera.operators.features import (
    ColumnTransforms,
    FeatureSpec,
    drop_invalid,
    fit_encoders,
    slot_names,
    training_levels,
)
from tessera.session import checkpoint_dir

DEFAULT_SEED = 40


def regressor(kind: str, label: str, features: str = "features", prediction: str = "prediction",
              seed: int = DEFAULT_SEED, **params):
    """An MLlib regressor for ``kind``.

    ``linear``, ``ridge`` and ``lasso`` use the normal-equation solver: one
    pass over the rows builds the Gram matrix and the (penalised) problem is
    then solved at feature-count size, so the cost does not grow with
    iterations.  Penalties are on MLlib's standardised scale.
    """
    common = dict(featuresCol=features, labelCol=label, predictionCol=prediction)
    if kind == "linear":
        return LinearRegression(solver="normal", regParam=0.0, **common, **params)
    if kind == "origin":
        return LinearRegression(solver="normal", regParam=0.0, fitIntercept=False, **common, **params)
    if kind == "ridge":
        reg = params.pop("reg", 0.05)
        return LinearRegression(solver="normal", regParam=reg, elasticNetParam=0.0, standardization=True,
                                **common, **params)
    if kind == "lasso":
        reg = params.pop("reg", 0.05)
        solver = params.pop("solver", "normal")
        return LinearRegression(solver=solver, regParam=reg, elasticNetParam=1.0, standardization=True,
                                maxIter=params.pop("maxIter", 1000), tol=params.pop("tol", 1e-12),
                                **common, **params)
    if kind == "forest":
        return RandomForestRegressor(numTrees=params.pop("trees", 10), maxDepth=params.pop("maxDepth", 5),
                                     seed=seed, **common, **params)
    if kind == "boosted":
        return GBTRegressor(maxIter=params.pop("iters", 20), stepSize=params.pop("step", 0.1),
                            maxDepth=params.pop("maxDepth", 5), seed=seed, **common, **params)
    if kind == "tree":
        return DecisionTreeRegressor(maxDepth=params.pop("maxDepth", 5), seed=seed, **common, **params)
    raise ValueError(f"unknown regressor kind {kind!r}")


def classifier(kind: str, label: str, features: str = "features", prediction: str = "prediction",
               seed: int = DEFAULT_SEED, **params):
    """An MLlib classifier for ``kind`` (logistic, multinomial, forest, boosted)."""
    common = dict(featuresCol=features, labelCol=label, predictionCol=prediction)
    if kind == "logistic":
        return LogisticRegression(maxIter=params.pop("iters", 5), regParam=params.pop("reg", 0.1),
                                  elasticNetParam=params.pop("l1", 1.0), threshold=params.pop("threshold", 0.3),
                                  family="binomial", **common, **params)
    if kind == "multinomial":
        return LogisticRegression(maxIter=params.pop("iters", 10), regParam=params.pop("reg", 0.3),
                                  elasticNetParam=params.pop("l1", 0.6), family="multinomial", **common, **params)
    if kind == "forest":
        return RandomForestClassifier(numTrees=params.pop("trees", 10), seed=seed, **common, **params)
    if kind == "boosted":
        return GBTClassifier(maxIter=params.pop("iters", 10), stepSize=params.pop("step", 0.1), seed=seed,
                             **common, **params)
    raise ValueError(f"unknown classifier kind {kind!r}")


@dataclass
class PreparedRows:
    """Model rows with their split, encoded once and kept for repeated fits."""

    spec: FeatureSpec
    encoders: PipelineModel
    vectors: DataFrame  # key, label, split, features (training levels only)
    frame: DataFrame  # the valid model rows before encoding
    transforms: ColumnTransforms | None = None  # applied to the columns before they are encoded

    @property
    def names(self) -> list[tuple[int, str, str]]:
        return slot_names(self.encoders, self.spec)

    @property
    def training(self) -> DataFrame:
        return self.vectors.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.vectors.where(F.col("split") == "test")

    def release(self) -> None:
        self.vectors.unpersist()


def prepare_rows(frame: DataFrame, spec: FeatureSpec, persist: bool = True,
                 transforms: dict[str, list[str]] | None = None) -> PreparedRows:
    """Fit encoders on the training part of ``frame`` and encode every row once.

    ``frame`` holds valid model rows and a ``split`` column.  With
    ``transforms`` their columns are changed in place first, and rows left
    without a value drop out.  Rows whose levels were not seen in training
    drop out of the encoded frame (they can have no prediction).  The encoded
    frame is persisted because every fit and every metric reads it again; it
    holds only key, label, split and the feature vector.
    """
    stage = ColumnTransforms(spec=transforms) if transforms else None
    if stage is not None:
        frame = drop_invalid(stage.transform(frame), [spec.label] + spec.predictors)
    train = frame.where(F.col("split") == "train")
    encoders = fit_encoders(train, spec)
    keep = [c for c in [spec.key, spec.label, "split"] if c]
    vectors = encoders.transform(frame).select(*keep, "features")
    if persist:
        vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    return PreparedRows(spec=spec, encoders=encoders, vectors=vectors, frame=frame, transforms=stage)


@dataclass
class ModelFit:
    """A fitted estimator with the encoders it was trained behind."""

    prepared: PreparedRows
    model: object  # fitted MLlib model
    kind: str

    @property
    def spec(self) -> FeatureSpec:
        return self.prepared.spec

    @property
    def pipeline(self) -> PipelineModel:
        before = [self.prepared.transforms] if self.prepared.transforms is not None else []
        return PipelineModel(stages=before + list(self.prepared.encoders.stages) + [self.model])

    @property
    def names(self) -> list[str]:
        return [n for _, n, _ in self.prepared.names]

    def score(self, vectors: DataFrame | None = None, prediction: str = "prediction") -> DataFrame:
        """Predictions for encoded rows (all splits by default)."""
        vectors = self.prepared.vectors if vectors is None else vectors
        m = self.model.copy()
        m.setPredictionCol(prediction)
        return m.transform(vectors)


def fit_regression(prepared: PreparedRows, kind: str, **params) -> ModelFit:
    # Boosted trees checkpoint their error RDD every few rounds, but only when a folder is set.
    checkpoint_dir(prepared.vectors.sparkSession)
    est = regressor(kind, prepared.spec.label, **params)
    return ModelFit(prepared=prepared, model=est.fit(prepared.training), kind=kind)


def fit_classification(prepared: PreparedRows, kind: str, **params) -> ModelFit:
    checkpoint_dir(prepared.vectors.sparkSession)
    est = classifier(kind, prepared.spec.label, **params)
    return ModelFit(prepared=prepared, model=est.fit(prepared.training), kind=kind)


def score_table(df: DataFrame, pipeline: PipelineModel, spec: FeatureSpec, name: str) -> DataFrame:
    """Add or replace ``prediction_<name>`` on ``df``, keeping every row and every other column as it is.

    Transforms saved in the pipeline are applied to the predictors once.
    Rows with a predictor that is null or NaN, before or after its transform,
    or with a categorical level the model never saw, get a null prediction.
    They are scored with a stand-in level and their prediction is then
    blanked, so the whole table is one projection with no join back to the
    input and no refitting of any encoder.
    """
    return _scored(df, pipeline, spec, {f"prediction_{name}": F.col(pipeline.stages[-1].getPredictionCol())})


def score_classes(df: DataFrame, pipeline: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """Like :func:`score_table`, for a saved two-class model: adds ``probability`` of class 1 and ``prediction``.

    A row is predicted as class 1 from the model's own threshold on.
    """
    model = pipeline.stages[-1]
    probability = probability_of_one(model.getProbabilityCol())
    return _scored(df, pipeline, spec, {"probability": probability,
                                        "prediction": (probability >= F.lit(model.getThreshold())).cast("double")})


def prediction_effects(df: DataFrame, pipeline: PipelineModel, spec: FeatureSpec, means: list[float]) -> DataFrame:
    """How much each predictor moves a saved linear model's prediction away from that of the average row.

    Rows ``(key, predictor, effect)`` for every row that the model can score.  ``means`` are the means of the
    feature slots over the training rows.  A categorical predictor's effect adds up its indicators, so it does
    not matter which level has none.
    """
    names = slot_names(pipeline, spec)
    spans = {source: [slot for slot, _, own in names if own == source] for source in spec.predictors}
    features = next(s for s in pipeline.stages if isinstance(s, VectorAssembler)).getOutputCol()
    scored = _scored(df.select(spec.key, *spec.predictors), pipeline, spec, {"_x": vector_to_array(F.col(features))}).where(F.col("_x").isNotNull())
    weighed = F.zip_with(F.zip_with("_x", F.array(*map(F.lit, means)), lambda x, m: x - m),
                         F.array(*[F.lit(float(c)) for c in pipeline.stages[-1].coefficients]), lambda d, c: d * c)
    rows = scored.select(spec.key, weighed.alias("_w"))
    total = lambda slots: F.aggregate(F.slice("_w", slots[0] + 1, len(slots)), F.lit(0.0), lambda a, b: a + b) if slots else F.lit(0.0)
    effects = [F.struct(F.lit(source).alias("predictor"), total(slots).alias("effect")) for source, slots in spans.items()]
    return rows.select(spec.key, F.inline(F.array(*effects)))


def _scored(df: DataFrame, pipeline: PipelineModel, spec: FeatureSpec, outputs: dict) -> DataFrame:
    base = df.drop(*outputs)
    changes = [s for s in pipeline.stages if isinstance(s, ColumnTransforms)]
    rest = PipelineModel(stages=[s for s in pipeline.stages if not isinstance(s, ColumnTransforms)])
    levels = training_levels(pipeline, spec)
    # The model's columns are worked out beside the caller's, which keep their names and values in a struct.
    staged = base.select(F.struct(*[F.col(f"`{c}`") for c in base.columns]).alias("_row"), *spec.predictors)
    for change in changes:
        staged = change.transform(staged)
    numeric = {f.name for f in staged.schema.fields if isinstance(f.dataType, T.NumericType)}
    valid = F.lit(True)
    for c in spec.numeric:
        valid = valid & (is_valid_number(c) if c in numeric else F.col(c).isNotNull())
    for c in spec.categorical:
        valid = valid & F.col(c).cast("string").isin(levels[c])
    valid = F.coalesce(valid, F.lit(False))
    inputs = [F.when(valid, F.col(c)).otherwise(F.lit(0)).cast("double").alias(c) for c in spec.numeric]
    inputs += [F.when(valid, F.col(c).cast("string")).otherwise(F.lit(levels[c][0])).alias(c) for c in spec.categorical]
    scored = rest.transform(staged.select("_row", valid.alias("_valid"), *inputs))
    return scored.select("_row.*", *[F.when(F.col("_valid"), value).alias(name) for name, value in outputs.items()])


def importances(fit: ModelFit) -> list[tuple[str, float]]:
    """Named feature importances of a tree ensemble, paired by slot."""
    vals = fit.model.featureImportances.toArray()
    return [(name, float(v)) for name, v in zip(fit.names, vals)]


def importances_by_source(fit: ModelFit) -> dict[str, float]:
    """Importances summed over each source column's slots."""
    out: dict[str, float] = {}
    vals = fit.model.featureImportances.toArray()
    for (slot, _, source) in fit.prepared.names:
        out[source] = out.get(source, 0.0) + float(vals[slot])
    return out


def probability_of_one(col: str = "probability"):
    return vector_to_array(F.col(col))[1]
