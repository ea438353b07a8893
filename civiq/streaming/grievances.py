"""Structured Streaming upkeep of the clean grievance fact and its live counts.

Raw grievance records arrive as files; each micro-batch is handled by ``foreachBatch``:

1. records whose non-null submission date does not parse are written aside;
2. the batch is cleaned exactly like the batch job (dates, year, standardised districts,
   keys, resolved flag, collapse, ``did``, category); the batch's *distinct* district
   spellings are scored against the district list, so spellings never seen before are
   handled;
3. the clean rows are appended to the stored fact as one batch, numbered like the micro-batch.

A key's rows are combined when the fact is read: the larger resolved flag counts. The counts by
category and by week come from the fact as read, so a re-sent record changes no count and a record
received months late still updates its own year and week.

A batch counts once it is complete, and writing it again replaces only itself. After a stop, the
stream repeats its unfinished batch and neither loses nor double counts records. Progress through
the source is kept in the stream's checkpoint folder, which belongs to one store.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civiq.operators.matching import DictionaryScorer
from civiq.plans import facts
from civiq.plans.districts import MATCH_THRESHOLD, DistrictMatcher
from civiq.plans.refresh import latest_values, merged_grievances
from civiq.plans.schemas import GRIEVANCES_SCHEMA
from civiq.sources.raw import GRIEVANCE_RAW_SCHEMA, spread_if_underpartitioned
from civiq.sources.store import BatchTable, TableStore

def read_record_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Raw grievance records from Parquet files dropped into ``landing``."""
    return (spark.readStream.schema(GRIEVANCE_RAW_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


@dataclass
class GrievanceStreamState:
    """The stored outputs of the grievance stream and the static lookups it uses."""

    store: TableStore
    dictionary: DataFrame
    dictionary_rows: int
    categories: DataFrame
    scorer: DictionaryScorer = field(init=False)

    def __post_init__(self) -> None:
        self.scorer = DictionaryScorer(self.dictionary)
        self.fact = BatchTable(self.store, "grievances", GRIEVANCES_SCHEMA)

    # ------------------------------------------------------------ outputs

    def clean_fact(self) -> DataFrame:
        """The stored clean grievance fact."""
        return merged_grievances(self.fact)

    def category_counts(self) -> DataFrame:
        """Current number of grievances by (year, category)."""
        return (latest_values(self.fact, "category", F.col("year").alias("year"))
                .groupBy("year", "category").agg(F.count(F.lit(1)).alias("num_grievances")))

    def weekly_counts(self) -> DataFrame:
        """Current number of grievances by (did, week_start), the Monday of the submission week."""
        week = F.to_date(F.date_trunc("week", "submission_date")).alias("week_start")
        return (latest_values(self.fact, "did", week).where(F.col("did").isNotNull())
                .groupBy("did", "week_start").agg(F.count(F.lit(1)).alias("num_grievances")))

    # ------------------------------------------------------------ one micro-batch

    def batch_matcher(self, records: DataFrame) -> DistrictMatcher:
        """District mapping for the distinct spellings of one micro-batch."""
        names = (records.where(F.col("district_name").isNotNull())
                 .select(F.col("district_name").alias("raw")).distinct())
        # A batch's spellings are few; the mapping is cached for the batch's joins.
        mapping = self.scorer.best(names, MATCH_THRESHOLD).cache()
        return DistrictMatcher(self.dictionary, self.dictionary_rows, mapping, mapping.count(),
                               self.scorer)

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch (the ``foreachBatch`` function); see the module docstring."""
        # A batch may arrive as a few large files; its records are cleaned on every core.
        records = spread_if_underpartitioned(records)
        self.store.write(f"quarantine/batch={batch_id}", facts.quarantined_dates(records))
        matcher = self.batch_matcher(records)
        try:
            self.fact.write(batch_id, "stream", facts.clean_grievances(records, self.categories, matcher))
        finally:
            matcher.mapping.unpersist()


def start_grievance_stream(records: DataFrame, state: GrievanceStreamState, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream: every micro-batch goes through :meth:`GrievanceStreamState.process`."""
    writer = (records.writeStream.foreachBatch(state.process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
