"""Streaming jobs that process the feeds as new data arrives.

Upstream rows can be duplicated or arrive days late. No job uses a watermark, since it would drop
late data. Results are independent of input batching and order, and a job restarted on the same
folder resumes where it stopped.

Each job is a function that returns a `DataStreamWriter`. Set a trigger and start it, or pass it to
`run_available_now` to process the current backlog.
"""

from pyspark.sql.streaming import DataStreamWriter


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process all input that is available now, then stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
