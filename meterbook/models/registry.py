"""Persist fitted models in a store, alongside the tables they were trained on."""

import uuid

from pyspark.ml.util import MLWritable

from meterbook.sources.store import Store


def save_model(store: Store, name: str, model: MLWritable) -> None:
    """Save a model and register it as the current version of ``name``. Earlier versions are retained."""
    relative_path = f"/{name}/{uuid.uuid4().hex}"
    model.save(store.root + relative_path)
    store.set_note(name, relative_path)


def get_model_path(store: Store, name: str) -> str:
    """Return the path of the current version of the named model."""
    relative_path = store.note(name)
    if relative_path is None:
        raise KeyError(f"No model '{name}' has been saved to {store.root}")
    return store.root + relative_path
