"""File system operations that the DataFrame API does not provide."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can write to."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{child}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to this folder."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        fs, glob_path = Folder(self.spark, f"{escaped_path}/{pattern}")._hadoop()
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in fs.globStatus(glob_path) or ()
        ]

    def make(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def touch(self) -> None:
        fs, path = self._hadoop()
        fs.create(path, False).close()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        fs, path = self._hadoop()
        fs.delete(path, True)

    def move_to(self, target: "Folder") -> None:
        fs, path = self._hadoop()
        if not fs.rename(path, target._hadoop()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def move_files(self, names: list[str], target: "Folder") -> None:
        """Move files to the same relative paths under ``target``, as Spark's output committer does on commit."""
        fs, _ = self._hadoop()
        path_cls = self.spark._jvm.org.apache.hadoop.fs.Path
        for parent in {name.rpartition("/")[0] for name in names}:
            fs.mkdirs(path_cls(f"{target.path}/{parent}"))
        for name in names:
            if not fs.rename(
                path_cls(f"{self.path}/{name}"), path_cls(f"{target.path}/{name}")
            ):
                raise OSError(
                    f"Could not move {name} from {self.path} to {target.path}"
                )
