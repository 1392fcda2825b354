"""The status of a running live-state query: its failure is kept beside the state, and cleared once it runs again.

``poll_live_state`` records how each of its own polls ended. A query that runs on between polls, or without any, is
watched by a listener instead, so the dashboard names the error as soon as the query stops.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from barometer.streaming.live_state import LiveState


class LiveStateListener(StreamingQueryListener):
    """Keeps ``state.source_error()`` true to the query whose name is ``query_name``, restarts included."""

    def __init__(self, state: LiveState, query_name: str):
        self.state = state
        self.query_name = query_name
        self.runs: set[str] = set()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self.runs.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._record(str(event.progress.runId), None)

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        self._record(str(event.runId), None)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            self._record(str(event.runId), event.exception.strip().split("\n")[0])
        self.runs.discard(str(event.runId))

    def _record(self, run: str, error: str | None) -> None:
        """Write a change only; a healthy query reports progress every few seconds."""
        if run in self.runs and self.state.source_error() != error:
            self.state.record_poll(error)
