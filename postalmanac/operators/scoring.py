"""Logistic regression on boolean features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnotnull, lit

from postalmanac.operators.relational import create_report_df
from postalmanac.sinks.scratch import materialize
from postalmanac.sinks.warehouse import Draft, Version

_INTERCEPT = "intercept"
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights for boolean feature columns. Nulls are treated as false."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        reg_param: float = 0.002,
        times: str | None = None,
    ) -> "LogisticModel":
        """Fit the model on rows where the boolean ``label_col`` is not null.

        Rows are first aggregated by feature vector and label, so the training set does not grow
        with the input, and then sorted to make the fit deterministic. ``times`` optionally names
        a sample weight column; by default each row has a weight of one.
        """
        vector_sql = (
            f"array({', '.join(f'if({name}, 1D, 0D)' for name in feature_cols)})"
        )
        weighted = (
            df.filter(isnotnull(label_col))
            .groupBy(
                expr(f"{vector_sql} AS pattern"),
                expr(f"CAST({label_col} AS double) AS label"),
            )
            .agg(F.sum(times or lit(1)).cast("double").alias("weight"))
        )
        # A pseudocount of 0.5 per class keeps the fit finite even if a class is missing.
        prior = df.sparkSession.range(2).selectExpr(
            f"array_repeat(0D, {len(feature_cols)})", "CAST(id AS double)", "0.5D"
        )
        train_df = (
            weighted.union(prior)
            .repartition(1)
            .sortWithinPartitions("pattern", "label")
        )
        train_df = materialize(train_df, "patterns")
        estimator = LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-3)
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("pattern"))
        )
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(feature_cols, model.coefficients)),
        }
        return cls(
            {
                name: round(float(value), _WEIGHT_DECIMALS)
                for name, value in weights.items()
            }
        )

    def save(self, draft: Draft, table: str) -> None:
        df = create_report_df(
            draft.spark, self.weights.items(), "feature string, weight double"
        )
        draft.write(table, df.coalesce(1))

    @classmethod
    def load(cls, version: Version, table: str) -> "LogisticModel":
        return cls(dict(version.read(table).collect()))

    def probability(self) -> Column:
        terms = [
            f"{weight}D" if name == _INTERCEPT else f"if({name}, {weight}D, 0D)"
            for name, weight in sorted(self.weights.items())
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def compute_ranking_metrics(
    df: DataFrame, score: Column, label: Column
) -> dict[str, float | None]:
    """Return the row count, ROC AUC, mean score and fraction of positive labels.

    Scores are binned to three decimal places, so only a histogram is collected to the driver.
    """
    bins = (
        df.groupBy(F.round(score, 3))
        .agg(count_if(label), count_if(~label), F.sum(score))
        .collect()
    )
    n_pos = n_neg = concordant_pairs = score_sum = 0
    for _, bin_pos, bin_neg, bin_score_sum in sorted(bins):
        concordant_pairs += bin_pos * (n_neg + bin_neg / 2)
        n_pos += bin_pos
        n_neg += bin_neg
        score_sum += bin_score_sum
    n_rows = n_pos + n_neg
    return {
        "n_held_out": n_rows,
        "area_under_roc": (
            concordant_pairs / (n_pos * n_neg) if n_pos and n_neg else None
        ),
        "mean_score": score_sum / n_rows if n_rows else None,
        "true_share": n_pos / n_rows if n_rows else None,
    }
