"""End-to-end streaming service: a producer and a consumer connected by a Parquet-backed topic."""

from pyspark.sql import DataFrame

from chatgauge.sources.tables import get_max_bytes_per_trigger
from chatgauge.sources.topics import ParquetTopic
from chatgauge.stores.service import ServiceTables
from chatgauge.streaming.consumer import LiveConsumer, WindowTiming
from chatgauge.streaming.producer import PUBLISHING_DELAY_S, LiveProducer
from chatgauge.streaming.runner import await_all


class LiveService:
    """Populates the history and scores in `tables` from streams of chat lines and directory pages.

    Every published line is counted in its event-time windows, however late it arrives. If
    `followed` is set, only the channels in the top `followed` directory positions are tracked.
    """

    def __init__(
        self,
        tables: ServiceTables,
        followed: int | None = None,
        eager: bool = False,
        documents: bool = False,
    ) -> None:
        self._spark, folder = tables.spark, tables.folder
        self.topic = ParquetTopic(self._spark, f"{folder}/live_topic")
        self.producer = LiveProducer(
            self._spark,
            f"{folder}/live_producer",
            self.topic,
            followed=followed,
            eager=eager,
        )
        timing = WindowTiming() if eager else WindowTiming(PUBLISHING_DELAY_S)
        self.consumer = LiveConsumer(tables, timing, documents=documents)

    def catch_up(
        self, lines: DataFrame, pages: DataFrame, finish: bool = False
    ) -> None:
        """Process all available data and stop. `finish` marks both streams as permanently ended."""
        await_all(self.producer.start(lines, pages))
        if finish:
            self.producer.finish()
        self.consumer.run(self._records())

    def run(self, lines: DataFrame, pages: DataFrame, every: str) -> None:
        """Run the producer and consumer concurrently until one of them fails or is stopped."""
        producer_query = self.producer.start(lines, pages, every)
        try:
            self.consumer.run(self._records(), every, beside=[producer_query])
        finally:
            producer_query.stop()

    def _records(self) -> DataFrame:
        return self.topic.stream(get_max_bytes_per_trigger(self._spark))
