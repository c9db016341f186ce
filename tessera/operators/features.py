"""Feature preparation: typed roles, category indexing, indicators, vectors, transforms.

The encoders are MLlib estimators fitted on training rows only and saved with
the model, so scoring later rows never re-derives category codes from them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, RFormula, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import TRANSFORMS, is_valid_number


@dataclass
class FeatureSpec:
    """Column roles of a model: label, categorical and numeric predictors, row key."""

    label: str
    categorical: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)
    key: str | None = None

    @property
    def predictors(self) -> list[str]:
        return self.categorical + self.numeric

    def columns(self) -> list[str]:
        cols = ([self.key] if self.key else []) + [self.label] + self.predictors
        return list(dict.fromkeys(cols))


CATEGORICAL_TYPES = (T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BinaryType)


def infer_spec(df: DataFrame, label: str, predictors: list[str], key: str | None = None) -> FeatureSpec:
    """Split predictors into categorical and numeric by type, in table order.

    Unknown names raise instead of being ignored.
    """
    unknown = [p for p in predictors if p not in df.columns]
    if unknown:
        raise ValueError(f"unknown predictor columns: {unknown}")
    cats, nums = [], []
    for f in df.schema.fields:
        if f.name not in predictors:
            continue
        if isinstance(f.dataType, CATEGORICAL_TYPES):
            cats.append(f.name)
        elif isinstance(f.dataType, T.NumericType):
            nums.append(f.name)
        else:
            raise ValueError(f"column {f.name} of type {f.dataType.simpleString()} cannot be a predictor")
    return FeatureSpec(label=label, categorical=cats, numeric=nums, key=key)


def cast_categoricals(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Categorical predictors as text, so every type indexes the same way."""
    return df.select(*[F.col(c).cast("string").alias(c) if c in spec.categorical else F.col(c) for c in df.columns])


def drop_invalid(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with null in any of ``cols`` or NaN in a floating one."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    cond = F.lit(True)
    for c in cols:
        cond = cond & (is_valid_number(c) if c in floating else F.col(c).isNotNull())
    return df.where(cond)


def encoder_stages(spec: FeatureSpec, features_col: str = "features") -> list:
    """Indexer, indicator encoder and assembler: indicator blocks first, then numerics.

    Levels are indexed by falling frequency with ties in ascending text order;
    the last-indexed (rarest) level of each column is the baseline.
    """
    stages = []
    ohe = []
    if spec.categorical:
        idx = [f"{c}__idx" for c in spec.categorical]
        ohe = [f"{c}__ohe" for c in spec.categorical]
        stages.append(
            StringIndexer(inputCols=spec.categorical, outputCols=idx,
                          stringOrderType="frequencyDesc", handleInvalid="skip")
        )
        stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True))
    stages.append(VectorAssembler(inputCols=ohe + spec.numeric, outputCol=features_col, handleInvalid="error"))
    return stages


def fit_encoders(train: DataFrame, spec: FeatureSpec, features_col: str = "features") -> PipelineModel:
    """Fit the encoder stages on training rows (one aggregation pass for all columns)."""
    return Pipeline(stages=encoder_stages(spec, features_col)).fit(train)


def training_levels(model: PipelineModel, spec: FeatureSpec) -> dict[str, list[str]]:
    """Levels per categorical column, in index order, from a fitted pipeline."""
    from pyspark.ml.feature import StringIndexerModel

    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return {c: list(labels) for c, labels in zip(stage.getInputCols(), stage.labelsArray)}
    return {}


def slot_names(model: PipelineModel, spec: FeatureSpec) -> list[tuple[int, str, str]]:
    """``(slot, name, source_column)`` for every slot of the assembled vector.

    Indicator slots are named ``<column>_<level>`` and come first, each block
    in index order without its last level; numeric slots follow.
    """
    levels = training_levels(model, spec)
    names = []
    for c in spec.categorical:
        for lv in levels.get(c, [])[:-1]:
            names.append((f"{c}_{lv}", c))
    for c in spec.numeric:
        names.append((c, c))
    return [(i, n, s) for i, (n, s) in enumerate(names)]


def level_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows ``(column_name, level, idx, n)``: 0-based index by falling count, ties by text.

    The ranking window runs per column over its distinct levels only.
    """
    from tessera.operators.profile import long_levels

    counts = (
        long_levels(df, cols).where(F.col("level").isNotNull())
        .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    )
    # Binary collation compares UTF-8 bytes, the tie order of the indexer.
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("level").asc())
    return counts.select("column_name", "level", (F.row_number().over(w) - 1).cast("int").alias("idx"), "n")


def transform_columns(df: DataFrame, spec: dict[str, list[str]], in_place: bool = True) -> DataFrame:
    """Apply relationship transforms ``{kind: [columns]}`` in map order.

    In place, a column is replaced by its transformed value; otherwise a
    column ``<column>_<suffix>`` is added.  All transforms become one
    projection, and values are double precision with null where undefined.
    """
    current = {c: F.col(c) for c in df.columns}
    added: list[tuple[str, Column]] = []
    for kind, cols in spec.items():
        if kind not in TRANSFORMS:
            raise ValueError(f"unknown transform {kind!r}")
        suffix, fn = TRANSFORMS[kind]
        for c in cols:
            if c not in df.columns:
                raise ValueError(f"unknown column {c!r} in transform {kind!r}")
            if in_place:
                current[c] = fn(current[c])
            else:
                added.append((f"{c}_{suffix}", fn(F.col(c))))
    out = [current[c].alias(c) for c in df.columns]
    return df.select(*out, *[e.alias(n) for n, e in added])


class ColumnTransforms(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that applies relationship transforms in place, and is saved with the model behind it.

    Columns that a table lacks are passed over, as rows to be scored have no label yet.
    """

    spec = Param(Params._dummy(), "spec", "transforms as {kind: [columns]}, applied in this order")

    @keyword_only
    def __init__(self, spec: dict[str, list[str]] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def applied(self, df: DataFrame) -> dict[str, list[str]]:
        """The transforms of the columns that ``df`` has."""
        return {kind: [c for c in cols if c in df.columns] for kind, cols in self.getOrDefault(self.spec).items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return transform_columns(dataset, self.applied(dataset))


def formula_frame(df: DataFrame, formula: str, key: str) -> DataFrame:
    """Label and feature array from an additive formula such as ``y ~ a + b``.

    String terms become indicators (levels by falling frequency, the rarest
    dropped); a string label is indexed the same way.
    """
    rf = RFormula(formula=formula, featuresCol="_features", labelCol="label",
                  stringIndexerOrderType="frequencyDesc", handleInvalid="error")
    model = rf.fit(df)
    out = model.transform(df)
    return out.select(key, F.col("label").cast("double"), vector_to_array("_features").alias("features"))
