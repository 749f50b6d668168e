"""Logistic regression classifier shared by the prediction jobs."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

# Floating-point sums across partitions vary slightly between runs; this precision is reproducible.
_DECIMALS = 6


def predict_class_probabilities(
    train_df: DataFrame, df: DataFrame, **params
) -> DataFrame:
    """Fit a logistic regression and add the class probabilities to `df` as `chances`.

    Both inputs need a `features` column; `train_df` also needs a zero-based `label`. `params` are
    passed to MLlib's `LogisticRegression`. If `train_df` is empty, `chances` is null.
    """
    if train_df.isEmpty():
        return df.withColumn("chances", lit(None).cast("array<double>"))
    model = LogisticRegression(**params).fit(train_df)
    probabilities = transform(
        vector_to_array(col("probability")), lambda p: F.round(p, _DECIMALS)
    )
    return model.transform(df).select(*df.columns, probabilities.alias("chances"))
