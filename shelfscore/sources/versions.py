"""Atomic publishing of versioned outputs.

Each write goes to a new numbered directory, and a commit file written last makes it the current version.
An interrupted job therefore leaves the previous version readable, and a rerun never mixes its files
with older ones. Nothing is overwritten or deleted. Each output supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from shelfscore.sources.filesystem import Folder

_VERSION_NAME = re.compile(r"v[0-9]{10}")
_COMMIT_FILE = "_COMMIT"


@dataclass(frozen=True)
class Version:
    """A committed version, with its commit metadata in ``notes``."""

    name: str
    path: str
    notes: dict[str, Any]


def _format_version_name(number: int) -> str:
    return f"v{number:010d}"


def find_common_version_folder(files: Iterable[str]) -> str | None:
    """Return the version directory containing all the files, or None. Any Parquet reader can open the directory."""
    matches = (re.match(rf".*/{_VERSION_NAME.pattern}(?=/)", file) for file in files)
    version_dirs = {match and unquote(match[0]) for match in matches}
    return version_dirs.pop() if len(version_dirs) == 1 else None


class VersionedFolder:
    """A directory containing the versions of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._published: Version | None = None

    def names(self) -> list[str]:
        """List all version directory names, committed or not, oldest first."""
        return [name for name in self.folder.names() if _VERSION_NAME.fullmatch(name)]

    def get(self, name: str) -> Version | None:
        """Return the named version, or None if it has not been committed."""
        commit_file = f"{name}/{_COMMIT_FILE}"
        if not self.folder.exists(commit_file):
            return None
        return Version(
            name,
            f"{self.folder.path}/{name}",
            json.loads(self.folder.read_text(commit_file)),
        )

    def before(self, version: Version) -> Version | None:
        """Return the last committed version before ``version``, or None."""
        earlier_names = map(
            _format_version_name, range(int(version.name[1:]) - 1, 0, -1)
        )
        return next(filter(None, map(self.get, earlier_names)), None)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None."""
        return next(filter(None, map(self.get, reversed(self._newest_names()))), None)

    def _newest_names(self) -> list[str]:
        """Return version names covering at least the latest commit and anything after it.

        Skip the directory listing if this instance published the latest version.
        """
        if self._published and not self.folder.exists(
            _format_version_name(int(self._published.name[1:]) + 1)
        ):
            return [self._published.name]
        return self.names()

    def current(self) -> Version:
        """Return the latest committed version. Raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self.folder.path}")
        return version

    def publish(self, write_fn: Callable[[str], None], **metadata: Any) -> Version:
        """Call ``write_fn`` with a new version path, then commit the version with JSON-serializable metadata."""
        name = _format_version_name(
            max((int(name[1:]) for name in self._newest_names()), default=0) + 1
        )
        version = Version(name, f"{self.folder.path}/{name}", metadata)
        write_fn(version.path)
        self.folder.create_text(f"{name}/{_COMMIT_FILE}", json.dumps(metadata))
        self._published = version
        return version
