"""Row sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Because every row is an independent trial, the sample is stratified by
    construction: within any stratum of n rows the number kept is
    Binomial(n, fraction), whatever the strata are, so no list of strata has
    to be gathered on the driver.  Each task seeds its sampler from ``seed``
    and its partition index, so the same input splits give the same sample.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
