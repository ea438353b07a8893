"""One load's inputs and derived pieces, built lazily and at most once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from civiq.plans import facts
from civiq.plans.districts import DistrictMatcher
from civiq.sources.raw import FACT_INPUTS, RawInputs, read_raw_inputs


class LoadContext:
    """Raw inputs read from ``folder`` and the pieces every job derives from them.

    The district matcher (dictionary and spelling mapping) is checkpointed once and shared
    by both facts. Facts are lazy plans; jobs that store them write and read them back. A job that
    needs only one of the two facts names it in ``uses``; the other raw table is then neither opened
    nor scanned for spellings, and may be absent.
    """

    def __init__(self, spark: SparkSession, folder: str, raw: RawInputs | None = None,
                 uses: tuple[str, ...] = FACT_INPUTS):
        self.spark = spark
        self.folder = folder
        self.raw = raw if raw is not None else read_raw_inputs(spark, folder, uses)

    @cached_property
    def matcher(self) -> DistrictMatcher:
        """District list and the mapping of every raw spelling of the inputs in use."""
        return facts.build_matcher(self.raw)

    @cached_property
    def enrollment_core(self) -> DataFrame:
        """Clean enrollment fact without institute ids (enough for every report)."""
        return facts.enrollment_core(self.raw.enrollment, self.matcher)

    @cached_property
    def enrollment_build(self) -> facts.EnrollmentBuild:
        """Clean enrollment fact with institute ids, and the institute dimension."""
        return facts.clean_enrollments(self.raw.enrollment, self.matcher)

    @cached_property
    def grievances(self) -> DataFrame:
        """Clean grievance fact."""
        return facts.clean_grievances(self.raw.grievance, self.raw.categories, self.matcher)
