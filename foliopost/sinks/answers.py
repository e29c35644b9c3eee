"""Recorded mail server responses and a simulated server that replays them."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from foliopost.functions.dates import timestamp_ntz_literal
from foliopost.functions.text import is_blank, is_filled, mailbox
from foliopost.operators.hot_keys import skew_join
from foliopost.sinks.batches import BatchTable


def get_responses_as_of(responses: DataFrame, as_of: datetime) -> DataFrame:
    """Return responses effective by ``as_of``, with the mailbox ``box``, sort key ``order``, ``reply`` and ``outcome``.

    The outcome is ``accepted``, ``bounced`` (accepted, but followed by a bounce notice), ``refused`` or ``deferred``.
    """
    reply = col("reply")
    success_outcome = when(is_blank("bounce"), "accepted").otherwise("bounced")
    failure_outcome = when(reply.startswith("5"), "refused").otherwise("deferred")
    return responses.filter(
        is_filled("address") & (col("valid_from") <= timestamp_ntz_literal(as_of))
    ).select(
        mailbox("address").alias("box"),
        struct("valid_from", "answer_id").alias("order"),
        reply,
        when(reply.startswith("2"), success_outcome)
        .otherwise(failure_outcome)
        .alias("outcome"),
    )


@dataclass(frozen=True)
class ReplayServer:
    """A simulated mail server for delivery dry runs. It opens no connections.

    Each address gets its latest response in ``answers`` as of ``as_of``; mail to any other address is accepted.
    Submitted messages are written with their replies to a table at the ``queue`` path.
    """

    answers: DataFrame
    as_of: datetime
    queue: str

    def take(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Add ``status`` and ``reply`` to a batch of messages and write it to the queue.

        Read in filename order, the batch's files hold each account's messages in send order. They are range-partitioned,
        so a large account is written by many tasks. Mail that will bounce is accepted, as a server can't predict that.
        """
        latest = max_by(struct("outcome", "reply"), "order").alias("last")
        latest_responses = (
            get_responses_as_of(self.answers, self.as_of)
            .groupBy("box")
            .agg(latest)
            .select("box", "last.*")
        )
        status = when(
            col("outcome").isin("refused", "deferred"), col("outcome")
        ).otherwise("accepted")
        joined_df = skew_join(
            messages.withColumn("box", mailbox("to_address")),
            latest_responses,
            ["box"],
            "left",
        )
        sorted_df = joined_df.select(
            *messages.columns, status.alias("status"), "reply"
        ).orderBy("account", "send_no")
        return BatchTable(messages.sparkSession, self.queue, sorted_df.schema).write(
            sorted_df, batch_id
        )
