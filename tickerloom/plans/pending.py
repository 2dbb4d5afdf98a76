"""Plan incremental loads by finding the companies that are missing from the target tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tickerloom.operators.frames import (
    RUNTIME_FILTER_SETTINGS,
    salt_join_sides,
    union_all,
)
from tickerloom.operators.merge import find_new_rows
from tickerloom.operators.tickers import (
    MAX_BROADCAST_TICKERS,
    find_missing_tickers,
    find_pending_by_loader,
    with_normalized_ticker,
)
from tickerloom.plans.context import Context, JobResult
from tickerloom.runtime import observe_counts, materialize, session_settings, staged
from tickerloom.warehouse import tables
from tickerloom.warehouse.store import Snapshot

# A company counts as loaded as soon as one of its loader's tables has any row for it.
LOADER_TARGETS = {
    "balance": (tables.BALANCE,),
    "income": (tables.INCOME,),
    "cash_flow": tables.CASH_FLOW_TABLES,
    "ratio": (tables.RATIOS,),
    "price": (tables.PRICES,),
}


@dataclass(frozen=True)
class PendingLoad:
    """The tickers that still need loading, and the context to read their feeds from."""

    tickers: DataFrame
    count: int
    context: Context

    def without(self, *processed: DataFrame) -> DataFrame:
        """Return the pending tickers that appear in none of the ``processed`` DataFrames."""
        return find_new_rows(
            union_all(df.select("ticker") for df in processed).distinct(),
            self.tickers,
            ["ticker"],
        )

    def only_theirs(self, responses: DataFrame) -> DataFrame:
        """Filter ``responses`` to the pending tickers, tolerating skew. They must be read from ``self.context``."""
        if self.count <= MAX_BROADCAST_TICKERS:
            return responses
        salted, replicated = salt_join_sides(
            with_normalized_ticker(responses), self.tickers, ["ticker"], ["ingest_seq"]
        )
        # Spark builds a runtime filter only from a plain scan with a predicate.
        join_keys = materialize(replicated, "salted-tickers").filter("ticker >= ''")
        return salted.join(join_keys, ["ticker", "salt"], "left_semi").drop("salt")

    def result(self, rows: DataFrame, **counts: int) -> JobResult:
        """Build the job result, adding the number of pending tickers to ``counts``."""
        return JobResult(rows, {"pending_tickers": self.count, **counts})


@contextmanager
def find_pending(
    context: Context, snapshot: Snapshot, *targets: tables.Table
) -> Iterator[PendingLoad]:
    """Yield a ``PendingLoad`` for the companies that appear in none of the ``targets``.

    Within the block, responses for other tickers are filtered out at the scan, before they are parsed or shuffled. A
    small set of pending tickers, the usual case, is broadcast. For a large set, Spark builds a fixed-size Bloom filter,
    and the load's own join with ``tickers`` removes the false positives.
    """
    loaded = [snapshot.read(table, ["ticker"]) for table in targets]
    missing, counts = observe_counts(
        find_missing_tickers(snapshot.read(tables.COMPANIES), *loaded)
    )
    with staged(missing) as tickers:
        if (count := counts.get["rows"]) <= MAX_BROADCAST_TICKERS:
            yield PendingLoad(
                tickers,
                count,
                replace(context, landing=context.landing.narrowed_to(tickers)),
            )
        else:
            with session_settings(context.spark, RUNTIME_FILTER_SETTINGS):
                yield PendingLoad(tickers, count, context)


def plan_next_run(context: Context) -> DataFrame:
    """Return one row per loader and company that the next run would try to load."""
    targets = {
        loader: union_all(
            context.warehouse.read(table, ["ticker"]) for table in loader_tables
        )
        for loader, loader_tables in LOADER_TARGETS.items()
    }
    return find_pending_by_loader(context.warehouse.read(tables.COMPANIES), targets)
