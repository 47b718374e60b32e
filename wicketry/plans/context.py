"""Lazily built DataFrames of one landing area, shared by the jobs.

``MatchData`` holds the logical plans of the raw, clean and corrected tables
for one landing folder.  Nothing runs until a job acts on a result.  With
``materialize=True`` the raw table is checkpointed once into the shared
checkpoint folder, so jobs that read it from several branches parse each
landed document only once.  With ``materialize="headers"`` innings are left out,
for jobs that don't need them; with ``materialize="latest"`` only the latest document per match is kept,
for jobs that read just those from several branches.  ``materialize="tables"`` also stores the clean
deliveries, for jobs that build several tables from them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wicketry.session import apply_recommended_conf, cut_lineage, staged_table
from wicketry.sources import landing, rawload


class MatchData:
    def __init__(self, spark: SparkSession, source_dir: str, materialize: bool | str = False):
        apply_recommended_conf(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.materialize = materialize

    def _settle(self, dim: DataFrame) -> DataFrame:
        """Stage a dimension in materialising jobs, so every join of it in one
        plan reads the same numbered rows and none recomputes it.  The size of the
        stored table is known, so facts are joined to a small one by broadcast and
        aren't shuffled once per role."""
        return staged_table(dim, "dimension") if self.materialize else dim

    # -- landing ---------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        return landing.read_table(self.spark, self.source_dir, landing.MATCH_FILES)

    @cached_property
    def lines(self) -> DataFrame:
        return landing.read_table(self.spark, self.source_dir, landing.MATCH_LINES)

    @cached_property
    def venues(self) -> DataFrame:
        return landing.read_table(self.spark, self.source_dir, landing.VENUE_REGISTRY)

    # -- raw zone --------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        return rawload.landed_records(self.files, self.lines)

    @cached_property
    def raw(self) -> DataFrame:
        raw = rawload.accepted_documents(self.records)
        if self.materialize == "headers":
            return staged_table(raw.drop("innings"), "raw-headers")
        return cut_lineage(raw) if self.materialize in (True, "tables") else raw

    @cached_property
    def rejects(self) -> DataFrame:
        return rawload.rejected_records(self.records)

    # -- clean zone ------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        from wicketry.plans import clean
        return clean.match_detail_clean(self.raw)

    @cached_property
    def players(self) -> DataFrame:
        from wicketry.plans import clean
        return clean.player_clean(self.raw)

    @cached_property
    def deliveries(self) -> DataFrame:
        from wicketry.plans import clean
        deliveries = clean.delivery_clean(self.raw)
        return staged_table(deliveries, "clean-deliveries") if self.materialize == "tables" else deliveries

    @cached_property
    def officials(self) -> DataFrame:
        from wicketry.plans import clean
        return clean.match_officials(self.raw)

    # -- latest documents and corrected tables ----------------------------
    @cached_property
    def latest(self) -> DataFrame:
        from wicketry.plans import corrected
        # The staged documents are the winners already; choosing among them again changes nothing.
        return corrected.match_detail_latest(self.latest_raw if self.materialize == "latest" else self.raw)

    @cached_property
    def latest_raw(self) -> DataFrame:
        from wicketry.plans import corrected
        docs = corrected.latest_documents(self.raw)
        return cut_lineage(docs) if self.materialize == "latest" else docs

    @cached_property
    def latest_info(self) -> DataFrame:
        """The latest documents without their innings, for reports on headers."""
        from wicketry.plans import corrected
        if self.materialize == "latest":
            return self.latest_raw
        return corrected.latest_documents(self.raw, roots=("info",))

    @cached_property
    def balls_with_people(self) -> DataFrame:
        """Corrected deliveries with their document's map from name to person id."""
        from wicketry.plans import corrected
        return corrected.corrected_balls(corrected.with_people(self.latest_raw), extra=("people",))

    @cached_property
    def balls_corrected(self) -> DataFrame:
        """Corrected deliveries with internal columns (teams, VARIANT delivery)."""
        from wicketry.plans import corrected
        return corrected.corrected_balls(self.latest_raw)

    @cached_property
    def deliveries_corrected(self) -> DataFrame:
        from wicketry.plans import corrected
        return corrected.delivery_clean_corrected(self.balls_corrected)

    @cached_property
    def extras_detail(self) -> DataFrame:
        from wicketry.plans import corrected
        return corrected.delivery_extras_detail(self.balls_corrected)

    @cached_property
    def wickets_detail(self) -> DataFrame:
        from wicketry.plans import corrected
        return corrected.delivery_wickets_detail(self.balls_corrected)

    # -- dimensions ------------------------------------------------------
    @cached_property
    def team_dim(self) -> DataFrame:
        from wicketry.plans import star
        return self._settle(star.team_dim(self.clean))

    @cached_property
    def player_dim(self) -> DataFrame:
        from wicketry.plans import star
        return self._settle(star.player_dim(self.players, self.team_dim))

    @cached_property
    def venue_dim(self) -> DataFrame:
        from wicketry.plans import star
        return self._settle(star.venue_dim(self.clean))

    @cached_property
    def match_type_dim(self) -> DataFrame:
        from wicketry.plans import star
        return self._settle(star.match_type_dim(self.clean))

    @cached_property
    def date_dim(self) -> DataFrame:
        from wicketry.plans import star
        return self._settle(star.date_dim(self.clean))

    @cached_property
    def date_dim_corrected(self) -> DataFrame:
        from wicketry.plans import star
        return self._settle(star.date_dim_corrected(self.latest))

    @cached_property
    def referee_dim(self) -> DataFrame:
        from wicketry.plans import star
        return self._settle(star.referee_dim(self.officials))

    # -- facts -----------------------------------------------------------
    @cached_property
    def match_fact(self) -> DataFrame:
        from wicketry.plans import facts
        return facts.match_fact(self.clean, self.deliveries, self.date_dim, self.team_dim,
                                self.match_type_dim, self.venue_dim)

    @cached_property
    def delivery_enriched(self) -> DataFrame:
        from wicketry.plans import facts
        return facts.delivery_enriched(self.deliveries, self.team_dim, self.player_dim)

    @cached_property
    def delivery_fact(self) -> DataFrame:
        from wicketry.plans import facts
        return facts.delivery_fact(self.delivery_enriched)

    @cached_property
    def match_fact_corrected(self) -> DataFrame:
        from wicketry.plans import facts
        return facts.match_fact_corrected(
            self.latest, self.balls_corrected, self.date_dim_corrected,
            self.team_dim, self.match_type_dim, self.venue_dim, self.referee_dim, self.latest_officials)

    @cached_property
    def delivery_fact_corrected(self) -> DataFrame:
        from wicketry.plans import facts
        return facts.delivery_fact_corrected(self.balls_corrected, self.team_dim, self.player_dim)

    @cached_property
    def latest_officials(self) -> DataFrame:
        from wicketry.plans import corrected
        return corrected.latest_officials(self.latest_info)
