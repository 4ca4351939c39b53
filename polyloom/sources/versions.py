"""Snapshot metadata recording which directories make up each version of a `Table`."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote


class PartitionFiles(NamedTuple):
    """A file group: the files one write added to one partition, such as "day=2025-01-01" ("" if unpartitioned)."""

    write: str
    partition: str


def parse_partition_values(partition: str) -> dict[str, str]:
    """Parse a partition path into a mapping of column names to string values."""
    return {
        name: unquote(value)
        for name, _, value in (
            part.partition("=") for part in partition.split("/") if part
        )
    }


@dataclass(frozen=True)
class WriteMetadata:
    """Metadata for one write: its live partitions, its writer options, and whether all its partitions are live."""

    partitions: Sequence[str]
    options: Mapping[str, str]
    is_whole: bool = True


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's layout, schema, writes and last committed batch number per source."""

    partition_by: Sequence[str]
    sort_by: Sequence[str]
    number: int = 0
    schema: dict | None = None
    writes: Mapping[str, WriteMetadata] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        """Deserialize a version from the output of `to_json`."""
        fields = json.loads(text)
        return cls(
            **fields
            | {
                "writes": {
                    name: WriteMetadata(**write)
                    for name, write in fields["writes"].items()
                }
            }
        )

    def to_json(self) -> str:
        """Serialize this version to JSON for its version file."""
        return json.dumps(asdict(self))

    def pieces(self) -> list[PartitionFiles]:
        """Return the file groups in this version, oldest first."""
        return [
            PartitionFiles(name, partition)
            for name, write in self.writes.items()
            for partition in write.partitions
        ]

    def without(self, groups: Collection[PartitionFiles]) -> TableVersion:
        """Return a copy of this version without the given file groups."""
        removed_groups, writes = set(groups), {}
        for name, write in self.writes.items():
            if live := [
                partition
                for partition in write.partitions
                if (name, partition) not in removed_groups
            ]:
                writes[name] = WriteMetadata(
                    live,
                    write.options,
                    write.is_whole and len(live) == len(write.partitions),
                )
        return replace(self, writes=writes)
