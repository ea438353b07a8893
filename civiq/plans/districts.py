"""The district dictionary: the published list page plus appended names, with padded ids,
and the fuzzy mapping of every raw district spelling onto it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq.operators.dimensions import extend_ordered, position_ids
from civiq.operators.joins import materialize
from civiq.operators.matching import DictionaryScorer, distinct_values
from civiq.sources.html import extract_named_lists

# The list section that publishes this state's districts, and the two districts the list
# lacks, appended after it in this order.
DISTRICT_ANCHOR = "velantra"
EXTRA_DISTRICTS = ("Sarvanagar", "Ketrapol")
# Similarity a raw spelling must exceed to take a canonical name.
MATCH_THRESHOLD = 0.8


def current_list_items(pages: DataFrame, anchor: str = DISTRICT_ANCHOR) -> DataFrame:
    """Items (page_id, anchor, ord, name) of the latest fetched page whose ``anchor`` list is
    non-empty."""
    items = extract_named_lists(pages).where(F.col("anchor") == anchor)
    with_lists = items.select("page_id").distinct().join(
        pages.select("page_id", "fetched_at"), "page_id")
    chosen = with_lists.select(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return items.join(F.broadcast(chosen), "page_id")


def extended_district_list(pages: DataFrame, anchor: str = DISTRICT_ANCHOR,
                           extras: tuple[str, ...] = EXTRA_DISTRICTS) -> DataFrame:
    """(ord, name, source): the current list in order, then the extra names."""
    return extend_ordered(current_list_items(pages, anchor), extras)


def district_dimension(pages: DataFrame, anchor: str = DISTRICT_ANCHOR,
                       extras: tuple[str, ...] = EXTRA_DISTRICTS) -> DataFrame:
    """(did, name, ord): one row per list position; repeated names are not merged."""
    listed = extended_district_list(pages, anchor, extras)
    return position_ids(listed, "ord", "did").select("did", "name", "ord")


@dataclass
class DistrictMatcher:
    """The district dictionary and the raw-spelling mapping, each computed once.

    ``dictionary`` has (did, name, ord); ``mapping`` has one row per distinct raw spelling
    (raw, best, score, best_ord, best_did, matched). Both are checkpointed and counted, so
    the joins that use them can decide on a broadcast from their real sizes.
    """

    dictionary: DataFrame
    dictionary_rows: int
    mapping: DataFrame
    mapping_rows: int | None
    scorer: DictionaryScorer | None = None

    @classmethod
    def build(cls, pages: DataFrame, raw_columns: list[tuple[DataFrame, str]],
              threshold: float = MATCH_THRESHOLD) -> "DistrictMatcher":
        """Dictionary from the list pages; mapping of the given raw (DataFrame, column) pairs."""
        return cls.from_dictionary(district_dimension(pages), raw_columns, threshold)

    @classmethod
    def from_dictionary(cls, dictionary: DataFrame, raw_columns: list[tuple[DataFrame, str]],
                        threshold: float = MATCH_THRESHOLD) -> "DistrictMatcher":
        """Mapping of the given raw spellings onto a dictionary with (did, name, ord).

        The dictionary is a deterministic plan over a few page rows, so it is recomputed where
        used; the mapping, whose scoring is the expensive part, is checkpointed.
        """
        dictionary = dictionary.select("did", "name", "ord")
        scorer = DictionaryScorer(dictionary)
        mapping = materialize(scorer.best(distinct_values(raw_columns), threshold))
        return cls(dictionary, scorer.size, mapping, mapping.count(), scorer)

    def did_lookup(self, name_col: str) -> DataFrame:
        """(name_col, did): each listed name once, with its earliest id."""
        return (self.dictionary.groupBy("name").agg(F.min("did").alias("did"))
                .withColumnRenamed("name", name_col))
