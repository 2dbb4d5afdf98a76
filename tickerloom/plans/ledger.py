"""Track the quote responses that each job has applied, so that daily runs process only new data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tickerloom.operators.merge import find_new_rows
from tickerloom.runtime import materialize, run_concurrently
from tickerloom.sources.feeds import QUOTE_RESPONSES
from tickerloom.sources.landing import LandingArea
from tickerloom.warehouse.store import Transaction
from tickerloom.warehouse.tables import (
    PRICES,
    applied_responses_table,
    files_read,
    waiting_bars,
)

# An ingest_seq is eight bytes, so this limit keeps the broadcast to a few dozen megabytes.
MAX_BROADCAST_RESPONSES = 2_000_000


class PendingPriceInputs:
    """Incremental inputs of a price job: ``responses`` from unprocessed files, and deferred bars in ``waiting``.

    A file is reprocessed if it has changed, or if the price table has been replaced since the job read it.
    """

    def __init__(self, change: Transaction, landing: LandingArea, job: str):
        self._change, self._job = change, job
        origin = (
            change.tables[PRICES.name].origin if PRICES.name in change.tables else ""
        )
        self._landed = landing.files(QUOTE_RESPONSES).withColumn("origin", lit(origin))
        new_files = find_new_rows(
            change.read(files_read(job)), self._landed, self._landed.columns
        ).select("file")
        self.files = [file for (file,) in new_files.collect()]
        self.responses = landing.read(QUOTE_RESPONSES, self.files)
        self.waiting = change.read(waiting_bars(job))

    def close(self, deferred: DataFrame) -> None:
        """Record the processed files and the bars deferred to a later run, as part of the transaction."""
        state = {
            files_read: self._landed,
            waiting_bars: deferred.select(self.waiting.columns).hint("rebalance"),
        }
        writes = [
            partial(self._change.replace, get_table(self._job), rows)
            for get_table, rows in state.items()
        ]
        run_concurrently(self._change.spark, *writes)


class ResponseBacklog:
    """The responses in ``due`` that a job has not applied yet. Only their ``ingest_seq`` column is read."""

    def __init__(self, change: Transaction, job: str, due: DataFrame):
        self._change = change
        self._ledger = applied_responses_table(job)
        pending_seqs = find_new_rows(
            change.read(self._ledger),
            due.select("ingest_seq").distinct(),
            ["ingest_seq"],
        )
        self._numbers = materialize(pending_seqs, "backlog")
        self.count, self._first = self._numbers.agg(
            count("*"), F.min("ingest_seq")
        ).first()

    def select(self, responses: DataFrame) -> DataFrame:
        """Filter ``responses`` to the backlog. Statistics let Spark skip files with only older ``ingest_seq`` values."""
        recent = responses.filter(col("ingest_seq") >= lit(self._first))
        pending_seqs = (
            broadcast(self._numbers)
            if self.count <= MAX_BROADCAST_RESPONSES
            else self._numbers
        )
        return recent.join(pending_seqs, "ingest_seq", "left_semi")

    def mark_applied(self, deferred: DataFrame | None = None) -> None:
        """Mark the backlog as applied in the transaction, except for responses that a later run must reprocess."""
        if self.count:
            applied = (
                self._numbers
                if deferred is None
                else find_new_rows(deferred, self._numbers, ["ingest_seq"])
            )
            self._change.append(self._ledger, applied)
