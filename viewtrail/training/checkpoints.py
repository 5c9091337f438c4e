"""Management of versioned model checkpoints in a directory."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from viewtrail.models.parameters import Model, has_parameters
from viewtrail.storage import list_child_names

_NAME = re.compile(r"checkpoint-(?P<number>\d+)-epoch-(?P<epoch>\d+)")


class Checkpoint(NamedTuple):
    """The path of a saved model and its number of completed training epochs."""

    path: str
    epochs: int


@dataclass(frozen=True)
class CheckpointManager:
    """Saves each checkpoint as a new version, so a failed write cannot corrupt an earlier one."""

    spark: SparkSession
    path: str

    def save(self, model: Model, epoch: int) -> None:
        """Save a model that has been trained for a total of `epoch` epochs."""
        next_version = (
            max((int(match["number"]) for match in self._newest_first()), default=0) + 1
        )
        model.save(f"{self.path}/checkpoint-{next_version:04d}-epoch-{epoch:04d}")

    def latest(self) -> Checkpoint:
        """Return the latest fully written checkpoint."""
        for match in self._newest_first():
            if has_parameters(self.spark, f"{self.path}/{match[0]}"):
                return Checkpoint(f"{self.path}/{match[0]}", int(match["epoch"]))
        raise FileNotFoundError(f"There is no complete checkpoint in {self.path}")

    def _newest_first(self) -> list[re.Match]:
        matches = filter(
            None, map(_NAME.fullmatch, list_child_names(self.spark, self.path))
        )
        return sorted(matches, key=lambda match: int(match["number"]), reverse=True)
