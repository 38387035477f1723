"""Named branching of orders by session total, and the verdict records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordervet import schemas
from ordervet.operators.sessions import nan_safe_verdict


def branch_by_limit(scanned: DataFrame, limit: float = schemas.FRAUD_LIMIT,
                    total: str = "total") -> DataFrame:
    """Tag each order with ``limit-above`` (total >= limit) or ``limit-below``.

    The first matching branch wins and orders that match neither (a NaN
    total) are dropped, so the two branches are disjoint. One CASE keeps the
    upstream plan evaluated once instead of once per branch.
    """
    t = F.col(total)
    branch = (F.when(F.isnan(t) | t.isNull(), F.lit(None))
              .when(t >= F.lit(limit), F.lit(schemas.BRANCH_ABOVE))
              .when(t < F.lit(limit), F.lit(schemas.BRANCH_BELOW)))
    return scanned.withColumn("branch", branch).where(F.col("branch").isNotNull())


def split_branches(branched: DataFrame) -> dict[str, DataFrame]:
    """The branches as separate DataFrames, keyed by branch name."""
    return {name: branched.where(F.col("branch") == name)
            for name in (schemas.BRANCH_ABOVE, schemas.BRANCH_BELOW)}


def branch_verdicts(branches: dict[str, DataFrame],
                    order_id: str = "id") -> DataFrame:
    """Map limit-above to Fail and limit-below to Pass and fan both in.

    Any other branch name is ignored.
    """
    results = {schemas.BRANCH_ABOVE: "Fail", schemas.BRANCH_BELOW: "Pass"}
    parts = [df.select(F.col(order_id).alias("orderId"),
                       F.lit(schemas.CHECK_FRAUD).alias("checkType"),
                       F.lit(result).alias("validationResult"))
             for name, df in branches.items() if (result := results.get(name))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def verdicts(scanned: DataFrame, limit: float = schemas.FRAUD_LIMIT,
             total: str = "total", order_id: str = "id") -> DataFrame:
    """One FraudCheck verdict per order with a non-NaN total (fused form)."""
    result = nan_safe_verdict(F.col(total), limit)
    return (scanned.withColumn("validationResult", result)
            .where(F.col("validationResult").isNotNull())
            .select(F.col(order_id).alias("orderId"),
                    F.lit(schemas.CHECK_FRAUD).alias("checkType"),
                    "validationResult"))
