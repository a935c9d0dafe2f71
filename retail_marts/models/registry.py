"""Model registry. Each fit is saved as a new version, so a failure leaves earlier ones intact."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from retail_marts.config import Zones
from retail_marts.sources.storage import Folder

_POINTER_SUFFIX = ".saved"


def save_model(model: PipelineModel, zones: Zones, model_name: str) -> PipelineModel:
    """Save a model as the latest version of ``model_name`` and return the reloaded copy.

    Score with the returned copy. A freshly fitted model references its session, which Spark 4.1
    can no longer serialize to the executors once that session has used an ``Observation``.
    """
    path, folder, pointers = _versions(zones, model_name)
    version = int(max(pointers).removesuffix(_POINTER_SUFFIX)) + 1 if pointers else 0
    subfolder = f"{version:06d}-{uuid.uuid4().hex[:8]}"
    model.save(f"{path}/{subfolder}")
    folder.add_text(f"{version:06d}{_POINTER_SUFFIX}", subfolder)
    return load_model(zones, model_name)


def load_model(zones: Zones, model_name: str) -> PipelineModel:
    """Load the latest version of ``model_name`` to score new rows without refitting."""
    path, folder, pointers = _versions(zones, model_name)
    if not pointers:
        raise FileNotFoundError(f"No model at {path}")
    return PipelineModel.load(f"{path}/{folder.read_text(max(pointers))}")


def _versions(zones: Zones, model_name: str) -> tuple[str, Folder, list[str]]:
    path = f"{zones.output_of('models')}/{model_name}"
    folder = Folder(SparkSession.active(), path)
    return (
        path,
        folder,
        [entry for entry in folder.names() if entry.endswith(_POINTER_SUFFIX)],
    )
