"""Full refresh from landed files through bronze, silver and gold to the KPIs, resumable after any stage."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillroll.operators.conform import ExtraColumnPolicy, lowercase_column_names
from tillroll.operators.rules import (
    Rule,
    load_rules,
    require_known_tables,
    get_table_rules,
)
from tillroll.plans import checks
from tillroll.plans.bronze import load_source
from tillroll.plans.gold import compute_all_kpis, build_gold
from tillroll.plans.silver import (
    DIMENSIONS,
    cleanse_feed,
    build_ledger_entries,
    store_enriched,
    upsert_dimension,
)
from tillroll.plans.warehouse import FEEDS, ID_COLUMNS, Warehouse
from tillroll.session import run_concurrently
from tillroll.sources.records import ORIGIN_COLUMN_TYPES
from tillroll.sources.spec import Source, load_sources
from tillroll.storage import files
from tillroll.storage.scratch import materialize, scratch_scope
from tillroll.storage.table import Table

# Each stage is named after its output table. Stages in the same step run concurrently.
STEPS = (
    ("bronze_orders", "bronze_customers", "bronze_products"),
    ("silver_customers", "silver_products", "enriched"),
    ("sales_snapshot",),
)
STAGES = tuple(stage for step in STEPS for stage in step)


class Refresh:
    """A single refresh run. Stages share data only through stored tables, and each validates its output.

    Completed stages are recorded in the warehouse under `run_id`. A refresh with the same id, in any session,
    skips them; a new id reruns every stage. `source_names` are the configured names of the orders, customers
    and products sources, in that order.

    Extra columns never fail a refresh: name collisions are resolved with a suffix. `free_form_dates` also
    parses manually entered order dates, and `strict_dates` raises on unparseable ones.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source_config: str | None = None,
        rule_file: str | None = None,
        *,
        landing: str | None = None,
        source_names: Sequence[str] = FEEDS,
        run_id: str | None = None,
        extras: ExtraColumnPolicy = "keep",
        strict_dates: bool = False,
        free_form_dates: bool = False,
    ) -> None:
        sources = load_sources(warehouse.spark, source_names, source_config, landing)
        self.warehouse = warehouse
        self.sources: Mapping[str, Source] = dict(zip(FEEDS, sources, strict=True))
        self.rules: Sequence[Rule] = load_rules(warehouse.spark, rule_file)
        require_known_tables(self.rules, FEEDS)
        self.run_id = run_id or uuid.uuid4().hex
        self.extras = extras
        self._dates = {"strict_dates": strict_dates, "free_form_dates": free_form_dates}
        self._dimensions: dict[str, DataFrame] = {}

    def run(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including `stop_after`, and return their names."""
        if stop_after not in STAGES:
            raise ValueError(f"Unknown stage {stop_after!r}; the stages are {STAGES}")
        finished = self.finished()
        for stage in finished:
            self.tables()[stage].register()
        pending = [
            stage
            for stage in STAGES[: STAGES.index(stop_after) + 1]
            if stage not in finished
        ]
        for step in STEPS:
            self._run_step([stage for stage in step if stage in pending])
        return pending

    def finished(self) -> list[str]:
        markers = files.list_folder(self.warehouse.spark, self._journal)
        return [stage for stage in STAGES if stage in markers]

    def tables(self) -> dict[str, Table]:
        """Return the output table of each stage."""
        return {
            **{
                f"bronze_{feed}": self.warehouse.bronze(source)
                for feed, source in self.sources.items()
            },
            **{f"silver_{feed}": self.warehouse.dimension(feed) for feed in DIMENSIONS},
            "enriched": self.warehouse.enriched,
            "sales_snapshot": self.warehouse.snapshot,
        }

    @property
    def _journal(self) -> str:
        return f"{self.warehouse.location}/_runs/{self.run_id}"

    @scratch_scope()
    def _run_step(self, stages: Sequence[str]) -> None:
        """Cleanse each required feed once, even if several stages need it, then run the stages concurrently."""
        feeds = [
            feed for feed in FEEDS if "enriched" in stages or f"silver_{feed}" in stages
        ]
        run_concurrently(self.warehouse.spark, self._cleanse, feeds)
        run_concurrently(self.warehouse.spark, self._run_stage, stages)

    def _run_stage(self, stage: str) -> None:
        handlers: dict[str, Callable[[], None]] = {
            **{f"bronze_{feed}": partial(self._load, feed) for feed in FEEDS},
            **{f"silver_{feed}": partial(self._upsert, feed) for feed in DIMENSIONS},
            "enriched": self._enrich,
            "sales_snapshot": self._aggregate,
        }
        handlers[stage]()
        files.create_text(self.warehouse.spark, f"{self._journal}/{stage}", "")

    def _load(self, feed: str) -> None:
        source = self.sources[feed]
        table = load_source(
            self.warehouse,
            source,
            self.extras,
            load_id=self.run_id,
            collisions="rename",
        )
        checks.check_bronze(table, source, ID_COLUMNS[feed])

    def _cleanse(self, feed: str) -> None:
        bronze_df = lowercase_column_names(
            self.warehouse.bronze(self.sources[feed]).read()
        )
        if feed == "orders":
            self.warehouse.ledger.overwrite(
                build_ledger_entries(
                    bronze_df, self.rules, list(ORIGIN_COLUMN_TYPES), **self._dates
                )
            )
        else:
            self._dimensions[feed] = materialize(
                cleanse_feed(feed, bronze_df, self.rules, list(ORIGIN_COLUMN_TYPES))
            )

    def _upsert(self, feed: str) -> None:
        upsert_dimension(self.warehouse, feed, self._dimensions[feed], self.rules)
        checks.check_dimension(self.warehouse.dimension(feed), ID_COLUMNS[feed])

    def _enrich(self) -> None:
        store_enriched(
            self.warehouse.ledger,
            self.warehouse.enriched,
            *map(self._dimensions.get, DIMENSIONS),
        )
        key_columns = [
            rule.column.lower()
            for rule in get_table_rules(self.rules, "orders")
            if rule.is_key
        ]
        checks.check_enriched(self.warehouse.enriched, key_columns)

    def _aggregate(self) -> None:
        build_gold(self.warehouse)
        checks.check_snapshot(self.warehouse.snapshot, self.warehouse.enriched)


def refresh_kpis(
    warehouse: Warehouse,
    source_config: str | None = None,
    rule_file: str | None = None,
    **settings,
) -> DataFrame:
    """Run a full `Refresh` of the warehouse and compute the four KPIs from the stored snapshot."""
    Refresh(warehouse, source_config, rule_file, **settings).run()
    return compute_all_kpis(warehouse.spark.table(warehouse.snapshot.name))
