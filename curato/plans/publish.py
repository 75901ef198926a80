"""Publishing the models: staging as views, marts as tables.

Everything is rebuilt in full from the current warehouse tables; nothing
is incremental, so a rebuild from unchanged tables gives the same models.
Staging models are registered as temporary views.  Marts are written as Parquet
tables in their presentation order, each time into a new folder, and a view of the
mart's name is moved to it, so readers of an earlier version aren't disturbed.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.plans import models as MD


class ModelBuildError(RuntimeError):
    """Raised when a model fails to build; the job stops there."""


def write_models(
    spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.date, root: str
) -> dict[str, DataFrame]:
    """Rebuild the seven models from the warehouse tables, without publishing them yet.

    Marts are written under `root/<mart>.parquet`, where none may exist yet.  No view is
    touched, so the models of several states of the warehouse can be built at the same time.
    """
    models = MD.build_models(tables, as_of)
    marts = {name: f"{root.rstrip('/')}/{name}.parquet" for name in models if name not in MD.STAGING}

    def write(name: str) -> None:
        try:
            MD.order_mart(models[name], name).write.parquet(marts[name])
        except Exception as exc:
            raise ModelBuildError(f"model {name} failed to build") from exc

    # The marts don't depend on each other, so their jobs share the cluster.
    with ThreadPoolExecutor(len(marts)) as pool:
        list(pool.map(write, marts))
    return models | {name: spark.read.schema(models[name].schema).parquet(path) for name, path in marts.items()}


def show_models(models: dict[str, DataFrame]) -> None:
    """Move the view of each model's name to the given version."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def publish_models(
    spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.date, root: str
) -> DataFrame:
    """Rebuild and publish the seven models and return one row per model with its size.

    The sizes are counted when they are read."""
    models = write_models(spark, tables, as_of, root)
    show_models(models)
    sizes = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("model"), "row_count")
             for name, df in models.items()]
    return reduce(DataFrame.unionByName, sizes)
