"""Feature encoding with MLlib: string indexing, one-hot encoding, vector
assembly and normalization, and the combined encoder for a prepared table."""

from __future__ import annotations

from collections.abc import Sequence

from dataclasses import dataclass

from pyspark.ml.feature import (
    Normalizer,
    OneHotEncoder,
    OneHotEncoderModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def string_indexer(columns: Sequence[str]) -> StringIndexer:
    """Index text categories from 0 by falling frequency, ties alphabetical.

    NULL or unseen values are rejected when transforming.
    """
    cols = list(columns)
    return StringIndexer(
        inputCols=cols,
        outputCols=[f"{c}_index" for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid="error",
    )


def category_index_table(df: DataFrame, column: str) -> DataFrame:
    """``<column>, frequency, index`` for every category of ``column``.

    The indexer is fitted on the table (one counting pass) and applied to the
    per-category counts, so each category is numbered by the same model that
    encodes the rows.
    """
    model = string_indexer([column]).fit(df)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("frequency"))
    return model.transform(counts).select(
        column, "frequency", F.col(f"{column}_index").cast("int").alias("index")
    )


def one_hot(columns: Sequence[str], drop_last: bool = True) -> OneHotEncoder:
    """Index columns to sparse vectors of width categories - 1 (the last category all zeros)."""
    cols = list(columns)
    return OneHotEncoder(inputCols=cols, outputCols=[f"{c}_encoded" for c in cols], dropLast=drop_last)


def one_hot_index_table(index_table: DataFrame, index_col: str = "index", output: str = "encoded") -> DataFrame:
    """One-hot arrays (width categories - 1, the last category all zeros) for a
    table of category indexes. A single category cannot be encoded and is an error."""
    k = index_table.agg(F.max(index_col)).first()[0]
    if k is None or k < 1:
        raise ValueError("one-hot encoding needs at least two categories")
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(k) + 1, "name": index_col}}
    staged = index_table.withColumn(index_col, F.col(index_col).alias(index_col, metadata=meta))
    enc = OneHotEncoder(inputCols=[index_col], outputCols=["_vec"], dropLast=True).fit(staged)
    return enc.transform(staged).withColumn(output, as_array("_vec")).drop("_vec")


def assemble(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Concatenate numbers and vectors in order; a NULL input is an error."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def l1_normalizer(input_col: str = "features", output: str = "norm_features") -> Normalizer:
    """Divide each vector by its L1 norm; a zero vector stays zero."""
    return Normalizer(p=1.0, inputCol=input_col, outputCol=output)


def as_array(col: str):
    """A vector column as array<double>, for output and comparison."""
    return vector_to_array(F.col(col), "float64")


def _with_category_counts(df: DataFrame, index_cols: Sequence[str], sizes: Sequence[int]) -> DataFrame:
    """Mark index columns as nominal with a known number of values (and no value names).

    Category text can be empty, which MLlib rejects as an attribute name, so
    only the counts travel in the column metadata; one-hot encoding needs no more.
    """
    out = df
    for c, k in zip(index_cols, sizes):
        meta = {"ml_attr": {"type": "nominal", "num_vals": int(k), "name": c}}
        out = out.withColumn(c, F.col(c).alias(c, metadata=meta))
    return out


@dataclass
class FeatureEncoderModel:
    numeric: list[str]
    categories: list[str]
    indexer: StringIndexerModel | list[StringIndexerModel] | None
    sizes: list[int]
    encoder: OneHotEncoderModel | None
    assembler: VectorAssembler
    width: int

    def feature_names(self) -> list[tuple[str, str | None]]:
        """``(column, category)`` of every entry of the feature vector; the category is None for numeric columns."""
        names: list[tuple[str, str | None]] = [(c, None) for c in self.numeric]
        models = self.indexer if isinstance(self.indexer, list) else [self.indexer] if self.indexer else []
        labels = [list(x) for m in models for x in m.labelsArray]
        for column, values, size in zip(self.categories, labels, self.sizes):
            names += [(column, value) for value in values[: size - 1]]
        return names

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        if self.indexer is not None:
            index_cols = [f"{c}_index" for c in self.categories]
            for model in self.indexer if isinstance(self.indexer, list) else [self.indexer]:
                out = model.transform(out)
            out = _with_category_counts(out, index_cols, self.sizes)
            out = self.encoder.transform(out)
        return self.assembler.transform(out)


class FeatureEncoder:
    """Index and one-hot encode ``categories``; assemble ``numeric`` then the encoded columns.

    Fitting is one counting pass for all category columns (the indexer); the
    encoder and assembler take their sizes from the indexer, not from the data.
    """

    def __init__(
        self, numeric: Sequence[str], categories: Sequence[str], output: str = "features", handle_unseen: str = "error"
    ):
        """``handle_unseen='keep'`` maps categories not seen when fitting to an
        extra last index (encoded as all zeros) instead of failing."""
        if handle_unseen not in ("error", "keep"):
            raise ValueError(handle_unseen)
        self.numeric = list(numeric)
        self.categories = list(categories)
        self.output = output
        self.handle_unseen = handle_unseen

    def fit(self, df: DataFrame, labels: Sequence[Sequence[str]] | None = None) -> FeatureEncoderModel:
        """Fit on ``df``; with ``labels`` (one list per category column, most
        frequent first) the indexer is built from them and no pass is needed."""
        indexer = encoder = None
        sizes: list[int] = []
        if self.categories:
            if labels is None:
                indexer = string_indexer(self.categories).setHandleInvalid(self.handle_unseen).fit(df)
            else:
                # One model per column: label arrays of different lengths stay exact.
                indexer = [
                    StringIndexerModel.from_labels(
                        list(x), inputCol=c, outputCol=f"{c}_index", handleInvalid=self.handle_unseen
                    )
                    for c, x in zip(self.categories, labels)
                ]
            models_ = indexer if isinstance(indexer, list) else [indexer]
            extra = 1 if self.handle_unseen == "keep" else 0
            sizes = [len(x) + extra for m in models_ for x in m.labelsArray]
            index_cols = [f"{c}_index" for c in self.categories]
            empty = df.limit(0)
            for model in models_:
                empty = model.transform(empty)
            staged = _with_category_counts(empty, index_cols, sizes)
            encoder = one_hot(index_cols).fit(staged)
        assembler = assemble(self.numeric + [f"{c}_index_encoded" for c in self.categories], self.output)
        width = len(self.numeric) + sum(max(k - 1, 0) for k in sizes)
        return FeatureEncoderModel(self.numeric, self.categories, indexer, sizes, encoder, assembler, width)
