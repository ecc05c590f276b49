"""Raking weights that make postings with a salary representative of all postings."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.functions.numbers import finite_or_null
from vacancylens.operators.materialize import collect_bounded, local_table

MARGINS = ("country", "is_junior", "is_remote")

_MAX_CELLS = 100_000
_WEIGHTS_SCHEMA = (
    "country string, is_junior boolean, is_remote boolean, n_jobs bigint, n_with_salary bigint, "
    "weight double, weighted_mean_salary_eur double"
)


def salary_coverage_weights(jobs: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Compute weights for postings with a salary by country, seniority and remote flag, and the weighted mean salary.

    Salary coverage varies widely between markets. Raking (iterative proportional fitting) scales the weights to match
    the total posting counts on each margin in turn. Countries without salary data are excluded. Postings in a cell
    share one weight, so a single aggregation reduces the table to four cells per country and raking runs on those.
    """
    salary = finite_or_null("salary_eur")
    counts = jobs.groupBy(*MARGINS).agg(
        F.count("*").alias("n_jobs"),
        F.count(salary).alias("n_with_salary"),
        F.avg(salary).alias("mean_salary"),
    )
    country_has_salary = F.sum("n_with_salary").over(Window.partitionBy("country")) > 0
    covered_df = counts.withColumn("covered", country_has_salary).where("covered")
    cells = pd.DataFrame(
        sorted(collect_bounded(covered_df, _MAX_CELLS, "cells to rake")),
        columns=covered_df.columns,
    )
    if cells.empty:
        return local_table(jobs.sparkSession, [], _WEIGHTS_SCHEMA)

    sample = cells.assign(weight=_rake(cells, MARGINS, n_iterations)).query(
        "n_with_salary > 0"
    )
    weighted_mean = np.average(
        sample["mean_salary"], weights=sample["weight"] * sample["n_with_salary"]
    )
    result = sample[[*MARGINS, "n_jobs", "n_with_salary", "weight"]].assign(
        mean=weighted_mean
    )
    return local_table(
        jobs.sparkSession, list(result.itertuples(index=False)), _WEIGHTS_SCHEMA
    )


def _rake(cells: pd.DataFrame, margins: Sequence[str], n_iterations: int) -> pd.Series:
    sample = cells[cells["n_with_salary"] > 0]
    targets = {
        margin: sample[margin].map(cells.groupby(margin)["n_jobs"].sum())
        for margin in margins
    }
    weight = pd.Series(1.0, index=sample.index)
    for margin in list(margins) * n_iterations:
        weight *= targets[margin] / (weight * sample["n_with_salary"]).groupby(
            sample[margin]
        ).transform("sum")
    return weight
