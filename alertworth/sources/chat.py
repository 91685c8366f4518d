"""Post report sections to a chat channel, one thread per alert."""

from __future__ import annotations

import hashlib
import json
import sys
from dataclasses import asdict, dataclass
from typing import Protocol

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

RECEIPTS_SCHEMA = """
    alert_name string, position int, section string, status string, message_id string, thread_id string,
    error string"""


@dataclass(frozen=True)
class Message:
    """A chat message. `key` is its idempotency key, and `thread_id` is None for a thread's first message."""

    key: str
    text: str
    thread_id: str | None


class Channel(Protocol):
    """A message sink. Implementations are pickled and called on executors."""

    def post(self, message: Message) -> str:
        """Send the message and return its ID, or raise on failure.

        Must be idempotent on the message key, because a retried task posts its messages again.
        """


@dataclass(frozen=True)
class OutboxChannel:
    """A channel that writes each message as a JSON file in a shared folder, for a relay to deliver."""

    folder: str

    def post(self, message: Message) -> str:
        filesystem, folder = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(f"{folder}/{message.key}.json") as stream:
            stream.write(json.dumps(asdict(message), ensure_ascii=False).encode())
        return message.key


def post_threads(sections: DataFrame, channel: Channel, run_date: str) -> DataFrame:
    """Post each alert's sections in order as one thread, and return a delivery receipt per section.

    A section that already has a `message_id` was delivered earlier and is not reposted. A failed reply
    does not block later messages. If a thread's first message fails, its replies are 'skipped' and other
    threads are unaffected. Threads have only a few sections, so each is posted by a single task.
    """

    def post_thread(thread: pd.DataFrame) -> pd.DataFrame:
        receipts, thread_id = [], None
        for index, section in enumerate(thread.sort_values("position").itertuples()):
            status = "sent"
            message_id = section.message_id
            error = None
            if index > 0 and thread_id is None:
                status = "skipped"
                error = "the thread could not be opened"
            elif pd.isna(message_id):
                key = hashlib.sha256(
                    f"{run_date}|{section.alert_name}|{section.section}".encode()
                ).hexdigest()
                try:
                    message_id = channel.post(
                        Message(key[:32], section.body, thread_id)
                    )
                except Exception as exc:
                    status, message_id, error = (
                        "failed",
                        None,
                        f"{type(exc).__name__}: {exc}",
                    )
            if index == 0:
                thread_id = message_id
            receipts.append(
                (
                    section.alert_name,
                    section.position,
                    section.section,
                    status,
                    message_id,
                    thread_id,
                    error,
                )
            )
        return pd.DataFrame(receipts)

    return sections.groupBy("alert_name").applyInPandas(post_thread, RECEIPTS_SCHEMA)


# Pickle these classes by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
