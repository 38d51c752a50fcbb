"""Cleaning of raw purchases: stripping, imputation, incomplete rows and duplicates.

Learned state (fill values) is fitted once as a small dict and applied as literals,
so the large table is scanned once to fit and once to transform, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens import schemas
from fraudlens.functions.text import strip_ws
from fraudlens.operators.stats import (column_medians, column_modes, medians_from_counts, modes_from_counts,
                                       null_safe_fill, value_counts)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def strip_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing Unicode white space from every string column."""
    targets = set(columns if columns is not None else string_columns(df))
    return df.select(*[
        strip_ws(F.col(f"`{c}`")).alias(c) if c in targets else F.col(f"`{c}`") for c in df.columns
    ])


@dataclass
class FillValues:
    """Fitted fill values: medians for numeric columns, modes for text columns."""

    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill nulls; numeric fill columns become double so fractional fills are kept."""
        out = []
        for c in df.columns:
            if c in self.medians:
                out.append(null_safe_fill(c, self.medians[c], "double"))
            elif c in self.modes:
                out.append(null_safe_fill(c, self.modes[c]))
            else:
                out.append(F.col(f"`{c}`"))
        return df.select(*out)

    def to_rows(self) -> list[tuple[str, str, str | None]]:
        rows = [("median", c, None if v is None else repr(float(v))) for c, v in self.medians.items()]
        rows += [("mode", c, v) for c, v in self.modes.items()]
        return rows

    @classmethod
    def from_rows(cls, rows) -> "FillValues":
        fv = cls()
        for kind, col, value in rows:
            if kind == "median":
                fv.medians[col] = None if value is None else float(value)
            else:
                fv.modes[col] = value
        return fv


def fit_medians(df: DataFrame, columns: Sequence[str] = schemas.NUMERIC_FILL_COLUMNS,
                exact: bool = True) -> FillValues:
    return FillValues(medians=column_medians(df, columns, exact=exact))


def fit_modes(df: DataFrame, columns: Sequence[str] = schemas.TEXT_COLUMNS) -> FillValues:
    return FillValues(modes=column_modes(df, columns))


def impute_median(df: DataFrame, columns: Sequence[str] = schemas.NUMERIC_FILL_COLUMNS,
                  exact: bool = True) -> DataFrame:
    """Fill numeric nulls with each column's median (exact, or approximate for huge inputs)."""
    return fit_medians(df, columns, exact).transform(df)


def impute_mode(df: DataFrame, columns: Sequence[str] = schemas.TEXT_COLUMNS) -> DataFrame:
    """Fill text nulls with each column's most frequent value, ties to the smallest."""
    return fit_modes(df, columns).transform(df)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any of `columns` (all by default). NaN is a value, not a null."""
    cols = list(columns if columns is not None else df.columns)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return df.where(cond)


def remove_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct, null equal to null; partial distinct runs before the shuffle."""
    return df.dropDuplicates()


def fit_cleaning(raw: DataFrame, exact_median: bool = True) -> FillValues:
    """Fit the fill values on stripped raw purchases (all rows, repeated rows counted).

    Both fits start from per-(column, value) counts, computed in one scan and one
    shuffle; the counts (distinct values only) are cached for the two small reads.
    """
    stripped = strip_strings(raw)
    if not exact_median:
        return FillValues(column_medians(stripped, schemas.NUMERIC_FILL_COLUMNS, exact=False),
                          column_modes(stripped, schemas.TEXT_COLUMNS))
    counts = value_counts(stripped, schemas.NUMERIC_FILL_COLUMNS, schemas.TEXT_COLUMNS).cache()
    try:
        medians = medians_from_counts(counts.where(F.col("num").isNotNull()), schemas.NUMERIC_FILL_COLUMNS)
        modes = modes_from_counts(counts.where(F.col("text").isNotNull()), schemas.TEXT_COLUMNS)
    finally:
        counts.unpersist()
    return FillValues(medians=medians, modes=modes)


def apply_cleaning(raw: DataFrame, fills: FillValues) -> DataFrame:
    """Strip, fill, drop rows without both timestamps, then keep one row per distinct row."""
    filled = fills.transform(strip_strings(raw))
    complete = drop_incomplete(filled)
    return remove_duplicates(complete)


def clean_purchases(raw: DataFrame, exact_median: bool = True) -> DataFrame:
    """The full cleaning of raw purchases; age and class come out as double."""
    return apply_cleaning(raw, fit_cleaning(raw, exact_median))
