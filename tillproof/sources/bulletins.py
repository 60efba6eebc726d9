"""Publish reports and alerts to an outbox directory as a title, summary facts and CSV attachments.

Delivery, by email or otherwise, is handled by a downstream consumer of the outbox.
"""

import hashlib
import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillproof.sources.csv_files import read_spreadsheet_csv, write_spreadsheet_csv
from tillproof.sources.filesystem import Folder, generate_staging_name
from tillproof.sources.publishing import ManifestStore


def hash_settings(settings: Mapping[str, object]) -> str:
    """Return a short, deterministic hash of the JSON-serialized settings."""
    return hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()[
        :10
    ]


def resolve_topic(
    topic: str, settings: Mapping[str, object], defaults: Mapping[str, object]
) -> str:
    """Suffix the topic with a hash of non-default settings, to avoid superseding other reports."""
    return topic if settings == defaults else f"{topic}-{hash_settings(settings)}"


class OutboxReport:
    """A job's report for one run date, stored in ``<outbox>/<topic>/<run date>``.

    The directory holds one set of files with fixed names. Republishing archives it under
    ``<outbox>/<topic>/_superseded`` and replaces it with a complete new version.
    """

    def __init__(
        self, spark: SparkSession, outbox_dir: str, topic: str, run_date: date
    ):
        self._spark = spark
        self._topic = topic
        self._run_date = run_date
        self._dates = Folder(spark, f"{outbox_dir}/{topic}")
        self._publication = ManifestStore(spark, f"{self._dates.path}/{run_date}")

    @property
    def contents(self) -> dict:
        """The current title, facts and attachments; empty until the report is published."""
        return self._publication.manifest

    def publish(
        self, title: str, attachments: Mapping[str, DataFrame], **facts: object
    ) -> None:
        """Stage the attachments, preserving row order, then publish them with a single rename."""
        staging_dir = generate_staging_name()
        date_str = self._run_date.isoformat()
        attachment_metadata = {}
        futures = []
        with ThreadPoolExecutor() as pool:
            for name, df in attachments.items():
                path = f"{self._topic}_{name}_{self._run_date:%Y%m%d}.csv"
                attachment_metadata[name] = {"path": path, "layout": dict(df.dtypes)}
                write_csv = inheritable_thread_target(self._spark)(
                    write_spreadsheet_csv
                )
                futures.append(
                    pool.submit(
                        write_csv, df, f"{self._dates.path}/{staging_dir}/{path}"
                    )
                )
        for future in futures:
            future.result()
        ManifestStore(self._spark, f"{self._dates.path}/{staging_dir}").publish(
            {
                "title": title,
                "run_date": date_str,
                "facts": facts,
                "attachments": attachment_metadata,
            }
        )
        if self._dates.holds(date_str):
            self._dates.rename(date_str, f"_superseded/{date_str}-{uuid.uuid4().hex}")
        self._dates.rename(staging_dir, date_str)
        self._publication = ManifestStore(self._spark, self._publication.path)

    def attachment_path(self, name: str) -> str:
        return f"{self._publication.path}/{self.contents['attachments'][name]['path']}"

    def attachment(self, name: str) -> DataFrame:
        """Read an attachment using the schema it was written with."""
        schema = self.contents["attachments"][name]["layout"]
        return read_spreadsheet_csv(self._spark, self.attachment_path(name), schema)
