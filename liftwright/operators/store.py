"""Assembly of the client feature store from the population and the feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from liftwright.sources.readers import require_columns

SPLIT_COL = "dataset_split"


def population_union(train: DataFrame, test: DataFrame, split_col: str = SPLIT_COL) -> DataFrame:
    """Stack the train and test populations by column name, tagged by split.

    Test rows lack ``treatment_flg`` and ``target`` and get nulls; repeated
    rows and clients present in both tables are kept.
    """
    tagged_train = train.withColumn(split_col, F.lit("train"))
    tagged_test = test.withColumn(split_col, F.lit("test"))
    out = tagged_train.unionByName(tagged_test, allowMissingColumns=True)
    lead = [c for c in ("client_id", "treatment_flg", "target") if c in out.columns]
    return out.select(*lead, split_col, *[c for c in out.columns if c not in lead and c != split_col])


def typed_fill(df: DataFrame, exclude: Sequence[str] = (), text: str = "missing", number=0) -> DataFrame:
    """Null strings become ``text``, null or NaN numbers become ``number``; other types keep nulls."""
    exclude = set(exclude)
    strings = [f.name for f in df.schema.fields
               if isinstance(f.dataType, StringType) and f.name not in exclude]
    numbers = [f.name for f in df.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in exclude]
    out = df
    if strings:
        out = out.fillna(text, subset=strings)
    if numbers:
        out = out.fillna(number, subset=numbers)
    return out


def assemble_feature_store(population: DataFrame, client_feats: DataFrame, purchase_feats: DataFrame,
                           client_col: str = "client_id") -> DataFrame:
    """Left-join client and purchase features to the population, then fill by type.

    The feature tables must hold one row per client; a repeated key would
    multiply population rows.
    """
    for name, df in (("population", population), ("client features", client_feats),
                     ("purchase features", purchase_feats)):
        require_columns(df, [client_col], name)
    joined = (population
              .join(client_feats, on=client_col, how="left")
              .join(purchase_feats, on=client_col, how="left"))
    return typed_fill(joined)


def split_filter(store: DataFrame, split: str = "train", split_col: str = SPLIT_COL) -> DataFrame:
    """Rows of one split; on a store partitioned by split this prunes partitions."""
    return store.where(F.col(split_col) == F.lit(split))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric column names in table order, minus ``exclude``."""
    exclude = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
