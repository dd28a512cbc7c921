"""Release every version of each person's record for long-term studies, and add to the release batch by batch.

Persons get a random pseudonym, and all of a person's dates move back by the
same random number of days, so that spans between them stay true. Both come from
a secret that is drawn once and stored with the other private state, in a folder
apart from the release. Whoever has the release alone can't tell who is who.

Layout: ``<private>/secret`` holds the secret, ``<private>/seen/run=<n>`` the
records of run ``n`` with their ids and versions, ``<private>/done/run=<n>`` marks
a finished run; ``<release>/run=<n>`` is what that run released. A run that was
stopped has no mark: nobody reads its folders, and the next run writes them anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veil.common import require_columns
from veil.functions.keyed_random import fresh_seed, keyed_bits, keyed_uniform

MOST_DAYS = 365


class HistoryRelease:
    """A growing release of record versions under ``release``, with its private state under ``private``.

    ``key`` names the person and ``arrived`` the moment of arrival; neither may be
    null. ``dates`` maps timestamp columns to the names of their released dates;
    ``values`` are released as they are.
    """

    def __init__(self, spark: SparkSession, release: str, private: str, key: str, arrived: str,
                 values: Sequence[str], dates: dict[str, str]):
        self.spark, self.key, self.arrived = spark, key, arrived
        self.release, self.private = release.rstrip("/"), private.rstrip("/")
        if self.private == self.release or self.private.startswith(f"{self.release}/"):
            raise ValueError("the private folder must not lie in the release")
        self.values, self.dates = list(values), dict(dates)

    def _stored(self, folder: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.private}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _secret(self) -> str:
        if self._stored("secret") is None:
            self.spark.createDataFrame([(fresh_seed(),)], "secret string").coalesce(1).write.parquet(f"{self.private}/secret")
        return self._stored("secret").first().secret

    def runs(self) -> list[int]:
        """The numbers of all finished runs."""
        done = self._stored("done")
        return [] if done is None else sorted(r.run for r in done.select("run").distinct().collect())

    def merge(self, batch: DataFrame) -> None:
        """Release the records of ``batch`` that were not released before, each (person, arrival) once.

        Versions go on from the person's last one, in order of arrival. A record
        that comes after later ones of its person gets the next number all the
        same, since released rows never change.
        """
        require_columns(batch, self.key, self.arrived, *self.values, *self.dates)
        secret, done = self._secret(), self.runs()
        run = max(done, default=0) + 1
        person = [self.key, self.arrived]
        columns = list(dict.fromkeys([*person, *self.values, *self.dates]))
        new = batch.select(*columns)
        if done:
            seen = self._stored("seen").filter(F.col("run").isin(done))
            first = batch.agg(F.min(self.arrived)).first()[0]
            if first is None:
                return
            # Only records as late as the batch's first can be in both.
            new = new.join(seen.filter(F.col(self.arrived) >= F.lit(first)).select(*person), person, "left_anti")
            last = seen.groupBy(self.key).agg(F.max("version").alias("__veil_last"))
            new = new.join(last, self.key, "left")
        else:
            new = new.withColumn("__veil_last", F.lit(None).cast("int"))
        # Rows are dealt out once, by a secret draw of each person, so that their order doesn't tell who is who.
        # Repeated deliveries are dropped, versions numbered and the release written in that order.
        draw = "__veil_draw"
        new = new.withColumn(draw, keyed_bits(secret, "order", self.key)).repartition(draw).dropDuplicates([draw, *person])
        place = F.row_number().over(Window.partitionBy(draw, self.key).orderBy(self.arrived))
        numbered = new.withColumn("version", (F.coalesce("__veil_last", F.lit(0)) + place).cast("int"))
        numbered.drop("__veil_last", draw).write.mode("overwrite").parquet(f"{self.private}/seen/run={run}")

        days = (F.floor(keyed_uniform(secret, "days", self.key) * MOST_DAYS) + 1).cast("int")
        pseudonym = F.sha2(F.concat_ws(":", F.lit(secret), F.lit("pseudonym"), F.col(self.key).cast("string")), 256)
        (self.spark.read.parquet(f"{self.private}/seen/run={run}").select(
            pseudonym.alias("pseudonym"), "version", *self.values,
            *[F.date_sub(F.to_date(c), days).alias(name) for c, name in self.dates.items()])
         .sortWithinPartitions("pseudonym", "version")
         .write.mode("overwrite").parquet(f"{self.release}/run={run}"))
        self.spark.createDataFrame([(True,)], "finished boolean").coalesce(1).write.mode("overwrite").parquet(
            f"{self.private}/done/run={run}")

    def read(self) -> DataFrame:
        """All that finished runs released."""
        runs = self.runs()
        if not runs:
            raise ValueError(f"nothing has been released to {self.release}")
        return self.spark.read.parquet(*[f"{self.release}/run={n}" for n in runs])
