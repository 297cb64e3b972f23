"""Grand totals for grouped reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_total_group(df: DataFrame, key: str = "main_category") -> DataFrame:
    """Duplicate each row into a grand total group with a null key. ``is_total`` distinguishes it from real nulls."""
    exploded_df = df.withColumn(
        "is_total", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    return exploded_df.withColumn(key, F.when(~F.col("is_total"), F.col(key)))
