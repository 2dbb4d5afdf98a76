"""Run streaming jobs against a landing directory or a replay of previously landed files."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.plans.context import Context
from tickerloom.sources.feeds import Feed
from tickerloom.sources.landing import LandingArea


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition: a source feed, a micro-batch handler and a result reader."""

    name: str
    feed: Feed
    apply_batch: Callable[[Context, DataFrame], None]
    read_result: Callable[[Context], DataFrame]

    def start(
        self,
        context: Context,
        stream_df: DataFrame | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query on ``stream_df``, which defaults to the feed's landing directory.

        With a trigger ``interval`` such as ``"1 minute"`` the job keeps running; otherwise it stops after processing all
        available data. The checkpoint is stored in the warehouse, so a restart resumes with the unprocessed files.
        """
        stream_df = (
            context.landing.stream(self.feed) if stream_df is None else stream_df
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: self.apply_batch(context, batch_df)
            )
            .option(
                "checkpointLocation",
                context.warehouse.root.path(f"_checkpoints/{self.name}"),
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, context: Context, stream_df: DataFrame | None = None
    ) -> DataFrame:
        """Process all available data and return the result."""
        self.start(context, stream_df).awaitTermination()
        return self.read_result(context)


def replay_feed(landing: LandingArea, feed: Feed, batches: int) -> DataFrame:
    """Stream all of a feed's landed files in place, split into ``batches`` micro-batches if there are enough files."""
    return landing.stream(
        feed, max(math.ceil(len(landing.scan(feed).inputFiles()) / batches), 1)
    )
