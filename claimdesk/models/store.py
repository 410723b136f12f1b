"""Versioned storage for fitted models in the warehouse."""

import logging

from pyspark.ml import PipelineModel

from claimdesk.filesystem import FileSystem
from claimdesk.scratch import unique_name
from claimdesk.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


class ModelStore:
    """Stores a model's versions under ``models/<name>/<number>``. A version is visible only once fully written."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self.folder = f"{warehouse.folder}/models/{name}"
        self._files = FileSystem(warehouse.spark, warehouse.folder)

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        return max(
            (int(name) for name in self._files.names(self.folder) if name.isdigit()),
            default=0,
        )

    def save(self, model: PipelineModel) -> int:
        """Save a model as the next version and return the version number."""
        staging_path = f"{self.folder}/_{unique_name()}"
        version = self.latest_version() + 1
        model.save(staging_path)
        self._files.move(staging_path, f"{self.folder}/{version}")
        log.info("model %s: saved version %d in %s", self.name, version, self.folder)
        return version

    def load(self, version: int | None = None) -> PipelineModel:
        """Load the given version, defaulting to the latest."""
        version = version or self.latest_version()
        if not version:
            raise FileNotFoundError(f"No model has been saved in {self.folder}")
        return PipelineModel.load(f"{self.folder}/{version}")
