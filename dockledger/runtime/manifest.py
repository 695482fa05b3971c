"""An atomically updated manifest of the files that make up a table."""

import json
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from dockledger.runtime import files


@dataclass(frozen=True)
class Manifest:
    """A double-buffered manifest whose writes alternate between two files in `folder`.

    Reads use the latest valid version, so an interrupted write leaves the previous one in effect,
    even on file systems without atomic rename.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the latest valid record with its 1-based ``version``, or ``{}`` if none exists."""
        records = []
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                records.append(
                    json.loads(files.read_text(self.spark, self._path(slot)))
                )
        return max(records, key=lambda record: record["version"], default={})

    def next_version(self) -> int:
        return self.read().get("version", 0) + 1

    def write(self, **record) -> None:
        version = self.next_version()
        text = json.dumps({"version": version, **record}, indent=2)
        files.write_text(self.spark, self._path(version), text)

    def _path(self, version: int) -> str:
        return files.child(self.folder, f"_manifest-{version % 2}.json")
