"""Persistable ``pyspark.ml`` stages whose transforms are native Spark
expressions (no Python UDFs), so a fitted ``PipelineModel`` scores rows inside
whole-stage code generation and can be saved and loaded as one model.

Fitted state (fill values, level lists, column statistics) is kept as a JSON
parameter. Stages that fill or code a column leave rows without that column
as they are, so a saved model also scores rows that carry no label.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.functions.rules import scoring_bmi, training_bmi
from cardiolens.functions.text import quoted

#: Up to so many levels are looked up in an expression instead of a joined table.
INLINE_LEVELS = 200


class _Base(Params, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = Param(Params._dummy(), "inputCols", "columns the stage reads", typeConverter=TypeConverters.toListString)
    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state)) if self.isDefined(self.state) else {}

    def _with_state(self, state: dict):
        self._set(state=json.dumps(state, sort_keys=True))
        return self


def _copy_params(source: Params, target: Params):
    for p in source.params:
        if source.isSet(p):
            target._set(**{p.name: source.getOrDefault(p)})
    return target


def literal_array(values: list, kind: T.DataType) -> Column:
    """A constant array, as one literal however many values it has."""
    return F.from_json(F.lit(json.dumps(values)), T.ArrayType(kind))


def with_codes(df: DataFrame, column: str, levels: list[str], output: str) -> DataFrame:
    """Add the 0-based position of each value among ``levels``; null if it is not there.

    A few levels are looked up in an expression. For more, the planner joins
    the levels as a table, which it can broadcast when they are small enough.
    """
    if not levels:
        return df.withColumn(output, F.lit(None).cast("int"))
    if len(levels) <= INLINE_LEVELS:
        mapping = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
        return df.withColumn(output, F.try_element_at(mapping, quoted(column)))
    table = df.sparkSession.range(1).select(
        F.posexplode(literal_array(levels, T.StringType())).alias("_code", "_level"))
    joined = df.join(table, quoted(column) == F.col("_level"), "left")
    return joined.withColumn(output, F.col("_code")).drop("_code", "_level")


def collect_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-null values of each text column, sorted by code point.

    One pass: the columns are unpivoted into (column, level) pairs and
    deduplicated with a map-side partial aggregation. The level lists are the
    vocabulary that a saved model carries, so they do reach the driver.
    """
    if not columns:
        return {}
    pairs = (
        df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("level")) for c in columns
        ])).alias("p"))
        .select("p.column_name", "p.level")
        .where(F.col("level").isNotNull())
        .distinct()
    )
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in pairs.collect():
        levels[r["column_name"]].append(r["level"])
    for found in levels.values():
        # Spark orders strings by their UTF-8 bytes, which is code point order.
        found.sort(key=lambda s: s.encode("utf-8"))
    return levels


class ExactImputer(Estimator, _Base):
    """Fill nulls: numeric columns with their exact median (as double), text
    columns with their most frequent value, ties to the smallest string.
    An all-null column keeps its nulls, or gets ``emptyFill`` if it is a number."""

    numericCols = Param(Params._dummy(), "numericCols", "columns filled with the median", typeConverter=TypeConverters.toListString)
    textCols = Param(Params._dummy(), "textCols", "columns filled with the mode", typeConverter=TypeConverters.toListString)
    emptyFill = Param(Params._dummy(), "emptyFill", "value of numeric columns without any", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, numericCols=None, textCols=None, emptyFill=None):
        super().__init__()
        self._setDefault(numericCols=[], textCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ExactImputerModel":
        numeric = self.getOrDefault(self.numericCols)
        text = self.getOrDefault(self.textCols)
        fills = exact_fill_values(df, numeric, text)
        if self.isSet(self.emptyFill):
            fills.update({c: self.getOrDefault(self.emptyFill) for c in numeric if fills[c] is None})
        model = ExactImputerModel()
        _copy_params(self, model)
        return model._with_state({"numeric": {c: fills[c] for c in numeric}, "text": {c: fills[c] for c in text}})


def exact_fill_values(df: DataFrame, numeric: list[str], text: list[str]) -> dict:
    """Exact medians of numeric columns and modes of text columns, ties to the smallest string."""
    return {**exact_medians(df, numeric), **exact_modes(df, text)}


def exact_modes(df: DataFrame, columns: list[str]) -> dict:
    """The most frequent value of each text column, from one table of value counts."""
    modes = dict.fromkeys(columns)
    if columns:
        pairs = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), quoted(c).cast("string").alias("value"))
                                             for i, c in enumerate(columns)]))).where("value is not null")
        counts = pairs.groupBy("i", "value").agg(F.count("*").alias("n"))
        for r in counts.groupBy("i").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("mode")).collect():
            modes[columns[r["i"]]] = r["mode"]
    return modes


def exact_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000, values_at_once: int = 1_000_000) -> dict:
    """The exact median of each numeric column; for an even count the mean of the middle two.

    A first pass brackets the middle with approximate quantiles, whose rank is off by
    at most one part in ``accuracy``. While a bracket may hold more than
    ``values_at_once`` rows, further passes narrow it in the same way. The last one counts
    the rows below it and each value inside it, so the largest task doesn't grow with the table.
    """
    medians: dict = dict.fromkeys(columns)
    if not columns:
        return medians
    margin = 2 / accuracy
    values = [quoted(c).cast("double") for c in columns]
    found = df.agg(*[F.count(v).alias(f"n{i}") for i, v in enumerate(values)],
                   *[F.percentile_approx(v, [0.5 - margin, 0.5 + margin], accuracy).alias(f"q{i}") for i, v in enumerate(values)]).first()
    known = [i for i in range(len(columns)) if found[f"n{i}"]]
    if not known:
        return medians
    brackets = {i: tuple(found[f"q{i}"]) for i in known}
    wide = [i for i in known if 3 * margin * found[f"n{i}"] > values_at_once]
    while wide:
        narrowed = _narrowed(df, {i: values[i] for i in wide}, brackets, {i: found[f"n{i}"] for i in wide}, accuracy)
        wide = [i for i in wide if narrowed[i][1] > values_at_once and narrowed[i][0] != brackets[i]]
        brackets |= {i: bracket for i, (bracket, _) in narrowed.items()}
    rows = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.when(values[i] >= brackets[i][0], values[i]).alias("value"), values[i].isNotNull().alias("counted"),
                 (values[i] <= brackets[i][1]).alias("inside")) for i in known])))
    # Rows below the bracket share the null value, which sorts first.
    counts = rows.where("counted and inside").groupBy("i", "value").agg(F.count("*").alias("n"))
    upto = counts.withColumn("upto", F.sum("n").over(Window.partitionBy("i").orderBy(F.asc_nulls_first("value"))))
    total = F.element_at(F.array(*[F.lit(found[f"n{i}"]) for i in range(len(columns))]), F.col("i") + 1)
    middle = upto.groupBy("i").agg(
        F.min(F.when(F.col("upto") >= F.floor((total + 1) / 2), F.col("value"))).alias("low"),
        F.min(F.when(F.col("upto") >= F.floor(total / 2) + 1, F.col("value"))).alias("high"))
    for r in middle.collect():
        medians[columns[r["i"]]] = 0.5 * r["low"] + 0.5 * r["high"]
    return medians


def _narrowed(df: DataFrame, values: dict[int, Column], brackets: dict[int, tuple], rows: dict[int, int], accuracy: int) -> dict[int, tuple]:
    """A smaller bracket around the middle rows of each column, and how many rows it may hold."""
    inside = {i: F.when(v.between(*brackets[i]), v) for i, v in values.items()}
    sizes = df.agg(*[F.count_if(v < brackets[i][0]).alias(f"b{i}") for i, v in values.items()],
                   *[F.count(v).alias(f"n{i}") for i, v in inside.items()]).first()
    share = {i: [((rows[i] + 1) // 2 - sizes[f"b{i}"]) / sizes[f"n{i}"], (rows[i] // 2 + 1 - sizes[f"b{i}"]) / sizes[f"n{i}"]] for i in values}
    cuts = {i: [max(0.0, low - 2 / accuracy), min(1.0, high + 2 / accuracy)] for i, (low, high) in share.items()}
    found = df.agg(*[F.percentile_approx(v, cuts[i], accuracy).alias(f"q{i}") for i, v in inside.items()]).first()
    return {i: (tuple(found[f"q{i}"]), (cuts[i][1] - cuts[i][0] + 2 / accuracy) * sizes[f"n{i}"]) for i in values}


class ExactImputerModel(Model, _Base):
    numericCols = ExactImputer.numericCols
    textCols = ExactImputer.textCols
    emptyFill = ExactImputer.emptyFill

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], textCols=[])

    def fill_values(self) -> dict:
        state = self._state()
        return {**state.get("numeric", {}), **state.get("text", {})}

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self._state()
        out = {}
        fills = {kind: {c: v for c, v in state.get(kind, {}).items() if c in df.columns} for kind in ("numeric", "text")}
        for c, v in fills["numeric"].items():
            x = quoted(c).cast("double")
            out[c] = x if v is None else F.coalesce(x, F.lit(float(v)))
        for c, v in fills["text"].items():
            out[c] = quoted(c) if v is None else F.coalesce(quoted(c), F.lit(v))
        return df.withColumns(out) if out else df


class LevelCoder(Estimator, _Base):
    """Replace each text column by the 0-based position of its value among the
    column's distinct values sorted by code point. Unseen values become null."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "LevelCoderModel":
        cols = self.getOrDefault(self.inputCols)
        levels = collect_levels(df, cols)
        model = LevelCoderModel()
        _copy_params(self, model)
        return model._with_state({"levels": levels})


class LevelCoderModel(Model, _Base):
    def __init__(self):
        super().__init__()

    def vocabularies(self) -> dict[str, list[str]]:
        return self._state().get("levels", {})

    def code(self, column: str, value: Column) -> Column:
        """Code of ``value`` under the levels fitted for ``column``; null if unseen."""
        levels = self.vocabularies()[column]
        if not levels:
            return F.lit(None).cast("int")
        mapping = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
        return F.try_element_at(mapping, value)

    def decode(self, column: str, code: Column) -> Column:
        """Level of a code, the inverse of :meth:`code`."""
        levels = self.vocabularies()[column]
        if not levels:
            return F.lit(None).cast("string")
        return F.try_element_at(F.array(*[F.lit(lv) for lv in levels]), code.cast("int") + 1)

    def _transform(self, df: DataFrame) -> DataFrame:
        for c, levels in self.vocabularies().items():
            df = with_codes(df, c, levels, c)
        return df


class PopulationScaler(Estimator, _Base):
    """Standardize columns with the mean and the population standard deviation
    (divisor n) of the fitting rows; a zero deviation is replaced by 1."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = self.getOrDefault(self.inputCols)
        model = PopulationScalerModel()
        _copy_params(self, model)
        return model._with_state({"stats": population_stats(df, cols)})


def population_stats(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """Mean, population deviation, scale and non-null count per column, one pass."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), F.count(x).alias(f"n{i}")]
    row = df.agg(*aggs).collect()[0]
    stats = {}
    for i, c in enumerate(cols):
        std = row[f"s{i}"]
        scale = 1.0 if std is None or std == 0.0 else std
        stats[c] = {"mean": row[f"m{i}"], "std": std, "scale": scale, "rows": row[f"n{i}"]}
    return stats


class PopulationScalerModel(Model, _Base):
    def __init__(self):
        super().__init__()

    def stats(self) -> dict[str, dict]:
        return self._state().get("stats", {})

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, s in self.stats().items():
            if s["mean"] is None:
                out[c] = F.col(c).cast("double")
            else:
                out[c] = (F.col(c).cast("double") - F.lit(s["mean"])) / F.lit(s["scale"])
        return df.withColumns(out)


class TrainingBmi(Transformer, _Base):
    """Append BMI from height (cm) and weight (kg). ``rounding`` is
    'scaled' (multiply by 100, half-even, divide: training) or 'nearest'
    (nearest 2-decimal value to the double: scoring)."""

    outputCol = Param(Params._dummy(), "outputCol", "BMI column", typeConverter=TypeConverters.toString)
    rounding = Param(Params._dummy(), "rounding", "'scaled' or 'nearest'", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="BMI", rounding="scaled"):
        super().__init__()
        self._setDefault(inputCols=["height", "weight"], outputCol="BMI", rounding="scaled")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        h, w = self.getOrDefault(self.inputCols)
        rule = training_bmi if self.getOrDefault(self.rounding) == "scaled" else scoring_bmi
        return df.withColumn(self.getOrDefault(self.outputCol), rule(F.col(h).cast("double"), F.col(w).cast("double")))


class DropFirstEncoder(Estimator, _Base):
    """Expand text columns into 0/1 indicators ``<column>_<level>`` for each
    level in code-point order except the first. A null gives all zeros and a
    single-level column disappears. Other columns pass through."""

    positional = Param(Params._dummy(), "positional", "name indicators by position", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=None, positional=False):
        super().__init__()
        self._setDefault(positional=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "DropFirstEncoderModel":
        cols = self.getOrDefault(self.inputCols)
        levels = collect_levels(df, cols)
        model = DropFirstEncoderModel()
        _copy_params(self, model)
        model._set(positional=self.getOrDefault(self.positional))
        return model._with_state({"levels": levels, "order": cols})


class DropFirstEncoderModel(Model, _Base):
    """Fitted drop-first indicators. With ``positional`` set, indicator
    columns are named ``_indicator_<i>`` so that names differing only in case
    (levels 'Female' and 'female') never collide; ``indicator_names`` keeps
    the readable ``<column>_<level>`` names in the same order."""

    positional = Param(Params._dummy(), "positional", "name indicators by position", typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(positional=False)

    def indicator_names(self) -> list[str]:
        state = self._state()
        return [f"{c}_{lv}" for c in state.get("order", []) for lv in state["levels"][c][1:]]

    def output_names(self) -> list[str]:
        """Column names the transform produces, in indicator order."""
        names = self.indicator_names()
        if self.getOrDefault(self.positional):
            return [f"_indicator_{i}" for i in range(len(names))]
        return names

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self._state()
        cols = state.get("order", [])
        pairs = [(c, lv) for c in cols for lv in state["levels"][c][1:]]
        indicators = [
            F.when(F.col(c) == F.lit(lv), F.lit(1)).otherwise(F.lit(0)).alias(name)
            for (c, lv), name in zip(pairs, self.output_names())
        ]
        kept = [quoted(c) for c in df.columns if c not in cols]
        return df.select(*kept, *indicators)


class IndicatorCodes(Estimator, _Base):
    """Number the levels of text columns for MLlib's sparse one-hot encoder.

    The encoder drops the last number, so the first level in code-point order
    gets it, as do nulls and levels unseen in fitting: all their indicators are
    zero. A column with fewer than two levels has no indicators and no number."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "IndicatorCodesModel":
        model = IndicatorCodesModel()
        _copy_params(self, model)
        return model._with_state({"levels": collect_levels(df, self.getOrDefault(self.inputCols))})


class IndicatorCodesModel(Model, _Base):
    def __init__(self):
        super().__init__()

    def coded(self) -> list[tuple[str, list[str], str]]:
        """Text column, its levels and the name of its number, for each column with indicators."""
        levels = self._state().get("levels", {})
        return [(c, levels[c], f"_level_{i}") for i, c in enumerate(self.getOrDefault(self.inputCols)) if len(levels[c]) > 1]

    def _transform(self, df: DataFrame) -> DataFrame:
        for column, levels, output in self.coded():
            df = with_codes(df, column, levels[1:], output)
            code = F.coalesce(output, F.lit(len(levels) - 1)).cast("double")
            nominal = {"ml_attr": {"type": "nominal", "name": output, "num_vals": len(levels)}}
            df = df.withColumn(output, code).withMetadata(output, nominal)
        return df


class TargetCoder(Estimator, _Base):
    """Code a text target as the 0-based position of its value among the
    distinct non-null values in code-point order; null becomes -1."""

    outputCol = Param(Params._dummy(), "outputCol", "code column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="target_code"):
        super().__init__()
        self._setDefault(outputCol="target_code")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "TargetCoderModel":
        (col,) = self.getOrDefault(self.inputCols)
        levels = collect_levels(df, [col])[col]
        model = TargetCoderModel()
        _copy_params(self, model)
        return model._with_state({"levels": levels})


class TargetCoderModel(Model, _Base):
    outputCol = TargetCoder.outputCol

    def __init__(self):
        super().__init__()
        self._setDefault(outputCol="target_code")

    def levels(self) -> list[str]:
        return self._state().get("levels", [])

    def _transform(self, df: DataFrame) -> DataFrame:
        (col,) = self.getOrDefault(self.inputCols)
        if col not in df.columns:
            return df  # scoring rows carry no target
        output = self.getOrDefault(self.outputCol)
        return with_codes(df, col, self.levels(), output).withColumn(output, F.coalesce(output, F.lit(-1)).cast("int"))


class ClassIndex(Estimator, _Base):
    """Map arbitrary numeric class values to the labels 0..k-1 a forest needs,
    in ascending class order, and map predictions back."""

    outputCol = Param(Params._dummy(), "outputCol", "label column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="label"):
        super().__init__()
        self._setDefault(outputCol="label")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ClassIndexModel":
        (col,) = self.getOrDefault(self.inputCols)
        classes = [r[0] for r in df.select(F.col(col).cast("double")).where(F.col(col).isNotNull()).distinct().collect()]
        model = ClassIndexModel()
        _copy_params(self, model)
        return model._with_state({"classes": sorted(classes)})


class ClassIndexModel(Model, _Base):
    outputCol = ClassIndex.outputCol

    def __init__(self):
        super().__init__()
        self._setDefault(outputCol="label")

    def classes(self) -> list[float]:
        return self._state().get("classes", [])

    def to_class(self, index: Column) -> Column:
        """Class value of a 0-based label index."""
        return F.try_element_at(literal_array(self.classes(), T.DoubleType()), index.cast("int") + 1)

    def _transform(self, df: DataFrame) -> DataFrame:
        (col,) = self.getOrDefault(self.inputCols)
        if col not in df.columns:
            return df  # scoring rows carry no label
        index = F.array_position(literal_array(self.classes(), T.DoubleType()), F.col(col).cast("double")) - 1
        output = self.getOrDefault(self.outputCol)
        # The forest reads the number of classes here; without it, it accepts at most a hundred.
        nominal = {"ml_attr": {"type": "nominal", "name": output, "num_vals": len(self.classes())}}
        return df.withColumn(output, F.when(index >= 0, index.cast("double"))).withMetadata(output, nominal)


class FeatureVector(Transformer, _Base):
    """Assemble numeric columns, in the given order, into one vector column.
    Columns are read by exact name, so any level text in a name is safe."""

    outputCol = Param(Params._dummy(), "outputCol", "vector column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        values = F.array(*[quoted(c).cast("double") for c in cols])
        return df.withColumn(self.getOrDefault(self.outputCol), array_to_vector(values))


class NumberedFeatures(Transformer, _Base):
    """Gives a table's features the names ``_x0``, ``_x1`` and so on, so that theirs can't clash with
    columns that later stages add. Rows that have these names already stay as they are."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        features = self.getOrDefault(self.inputCols)
        if "_x0" in df.columns and features[0] not in df.columns:
            return df
        kept = [quoted(c) for c in df.columns if c not in features]
        return df.select(*kept, *[quoted(c).alias(f"_x{i}") for i, c in enumerate(features)])
