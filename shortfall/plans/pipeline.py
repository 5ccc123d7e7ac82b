"""The scoring pipeline as one lazy plan over the four raw sources.

``Pipeline`` names each stage once; stages are plain DataFrames, built on
first use, so a query touches only the stages it needs and Catalyst sees
the whole chain from the Parquet scans to the result.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.config import DEFAULT_AS_OF, ScoringConfig
from shortfall.functions.dates import as_date, notice_date
from shortfall.functions.text import number
from shortfall.operators import demand as D
from shortfall.operators import explore as X
from shortfall.operators import master as M
from shortfall.operators import recalls as R
from shortfall.operators import scoring as S
from shortfall.operators import supply as P
from shortfall.session import stage_table
from shortfall.sources import extracts as EX
from shortfall.sources import landing as LA
from shortfall.sources.raw import CLAIMS, ITEMS, LICENSES, RECALLS, read_source, source_columns


@dataclass
class Sources:
    """The four raw tables. Without claims or recalls their component is unavailable to the scores."""

    items: DataFrame
    licenses: DataFrame
    claims: DataFrame | None
    recalls: DataFrame | None

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(
            items=read_source(spark, source_dir, ITEMS),
            licenses=read_source(spark, source_dir, LICENSES),
            claims=read_source(spark, source_dir, CLAIMS),
            recalls=read_source(spark, source_dir, RECALLS),
        )


    @classmethod
    def land(cls, extracts: DataFrame) -> "Sources":
        """The tables that raw extract files hold (see :mod:`shortfall.sources.landing`)."""
        summaries = stage_table(EX.extract_summaries(extracts), "extract-summaries")
        found = {table: LA.land(extracts, summaries, dataset) for dataset, table in EX.DATASET_TABLES.items()}
        schema = lambda table: ", ".join(f"{c} string" for c in source_columns(table)) + ", src_line bigint"
        for table in (ITEMS, LICENSES):  # without items there are no groups, without licenses no links
            if found[table] is None:
                found[table] = extracts.sparkSession.createDataFrame([], schema(table))
        return cls(found[ITEMS], found[LICENSES], found[CLAIMS], found[RECALLS])

    def for_groups(self) -> "Sources":
        """The same sources for jobs that only ask which group a product is in.

        Items and licenses keep the columns that decide it. A master made from them has
        the same codes and groups, carries no other texts through its shuffles and
        leaves their fields null.
        """
        kept = lambda df, columns: df.select(*[c for c in columns if c in df.columns])
        return Sources(kept(self.items, M.GROUP_ITEM_COLUMNS), kept(self.licenses, M.GROUP_LICENSE_COLUMNS), self.claims, self.recalls)

    def known_at(self, day: str | _dt.date) -> "Sources":
        """What was known on a past day: recalls dated up to it, and claims of years that had ended. Items and licenses stay as they are."""
        tomorrow = F.date_add(as_date(day), 1)
        return Sources(
            self.items,
            self.licenses,
            self.claims.where(number("claim_year").try_cast("int") + 1911 < F.year(tomorrow)),
            self.recalls.where(notice_date("notice_date") < tomorrow),
        )


class Pipeline:
    """Stages of the scoring pipeline for one set of sources and one as-of date."""

    def __init__(self, sources: Sources, as_of: str | _dt.date = DEFAULT_AS_OF, cfg: ScoringConfig | None = None,
                 external: DataFrame | None = None, materialize: bool = True):
        self.src = sources
        self.as_of = as_of
        self.cfg = cfg or ScoringConfig()
        self.external = external
        self.materialize = materialize

    def _cut(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write a stage with several consumers to the shared checkpoint folder
        once, so later stages (and global scalars over it) read it instead of
        recomputing it, and a lost executor recomputes from here."""
        if not self.materialize:
            return df
        return stage_table(df, purpose)

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str, **kw) -> "Pipeline":
        return cls(Sources.load(spark, source_dir), **kw)

    def at(self, as_of: str | _dt.date) -> "Pipeline":
        """The same sources at another as-of date, sharing the master and the
        linked claims (neither depends on the date)."""
        other = Pipeline(self.src, as_of, self.cfg, self.external, self.materialize)
        other.__dict__["linked_master"] = self.linked_master
        other.__dict__["linked_claims"] = self.linked_claims
        return other

    def with_external(self, external: DataFrame) -> "Pipeline":
        """The same sources with external signals per group, sharing the
        master and the linked claims (neither depends on the signals)."""
        other = Pipeline(self.src, self.as_of, self.cfg, external, self.materialize)
        other.__dict__["linked_master"] = self.linked_master
        other.__dict__["linked_claims"] = self.linked_claims
        return other

    # master
    @cached_property
    def linked_master(self) -> DataFrame:
        return self._cut(M.linked_master(self.src.items, self.src.licenses), "linked_master")

    @cached_property
    def master(self) -> DataFrame:
        return self.linked_master.select(*M.MASTER_COLUMNS)

    # supply
    @cached_property
    def license_activity(self) -> DataFrame:
        return P.license_activity(self.linked_master, self.as_of)

    @cached_property
    def supply(self) -> DataFrame:
        return P.supply_features(self.linked_master, self.as_of)

    # demand
    @cached_property
    def linked_claims(self) -> DataFrame:
        return self._cut(D.linked_claims(self.src.claims, self.master), "linked_claims")

    @cached_property
    def latest_year(self):
        return D.latest_year(self.linked_claims)

    @cached_property
    def annual(self) -> DataFrame:
        return D.annual_group_demand(self.linked_claims)

    @cached_property
    def demand(self) -> DataFrame:
        return D.features_from_linked(self.linked_claims)

    # recalls
    @cached_property
    def matched_recalls(self) -> DataFrame:
        return R.matched_events(self.src.recalls, self.master)

    @cached_property
    def recall(self) -> DataFrame:
        return R.recall_features(self.src.recalls, self.master, self.as_of)

    # scores
    @cached_property
    def components(self) -> DataFrame:
        demand = self.demand if self.src.claims is not None else None
        recall = self.recall if self.src.recalls is not None else None
        feats = S.assemble_features(self.master, self.supply, demand, recall, self.external)
        return S.component_scores(feats, self.cfg)

    @cached_property
    def scores(self) -> DataFrame:
        return S.scores_from_components(self.components, self.cfg.weights)

    @cached_property
    def scored_with_attributes(self) -> DataFrame:
        return X.scores_with_attributes(self.scores, self.master)

    @cached_property
    def top(self) -> DataFrame:
        return X.top_risk_groups(self.scores)
