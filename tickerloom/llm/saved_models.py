"""Model persistence, so that later batches and streams are scored exactly like the first batch.

Models are serialized as named NumPy arrays without pickle, so loading a file never executes code from it.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tickerloom.filesystem import Folder

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Atomically save a trained model to any file system that the Spark session can access.

    A folder holds one model per class. Saving a second model of the same class raises ``FileExistsError``.
    """
    class_name = type(model).__name__
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **dict(_flatten_to_arrays(model, class_name)))
    Folder(spark, folder).write_new_bytes(f"{class_name}.npz", buffer.getvalue())


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load the saved ``model_class`` instance (e.g. ``ToxicityModel``). Raises ``FileNotFoundError`` if missing."""
    directory = Folder(spark, folder)
    class_name = model_class.__name__
    if not directory.exists(f"{class_name}.npz"):
        raise FileNotFoundError(f"{folder} has no {class_name}")
    with np.load(
        io.BytesIO(directory.read_bytes(f"{class_name}.npz")), allow_pickle=False
    ) as arrays:
        return _restore_from_arrays(model_class, class_name, arrays)


def _flatten_to_arrays(value: Any, key: str) -> Iterator[tuple[str, np.ndarray]]:
    if is_dataclass(value):
        for field in fields(value):
            yield from _flatten_to_arrays(
                getattr(value, field.name), f"{key}.{field.name}"
            )
    else:
        yield key, np.asarray(value)


def _restore_from_arrays(cls: type, key: str, arrays: Mapping[str, np.ndarray]) -> Any:
    if is_dataclass(cls):
        # For backward compatibility, fields added after the file was written keep their defaults.
        saved_fields = [
            field
            for field in fields(cls)
            if is_dataclass(field.type) or f"{key}.{field.name}" in arrays
        ]
        return cls(
            **{
                field.name: _restore_from_arrays(
                    field.type, f"{key}.{field.name}", arrays
                )
                for field in saved_fields
            }
        )
    return arrays[key] if cls is np.ndarray else arrays[key].tolist()
