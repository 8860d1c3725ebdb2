"""Training job parameters and their config file loader. See params.toml for a description of each parameter."""

from __future__ import annotations

import json
import logging
import math
import tomllib
from dataclasses import dataclass, fields
from importlib import resources
from pathlib import Path

from hairline.functions.pixels import IMAGE_SIZE
from hairline.operators.batching import BATCH_SIZE
from hairline.operators.sampling import SEED

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Params:
    image_size: int = IMAGE_SIZE
    seed: int = SEED
    train: float | None = None
    val: float = 0.1
    test: float = 0.1
    model: str = "contrast"
    epochs: int = 1
    passes_per_epoch: int = 10
    lr: float = 0.001
    train_batch_size: int = BATCH_SIZE
    widths: tuple[int, int, int, int] = (64, 64, 128, 256)
    shares: int = 4
    batches_per_sync: int = 128
    val_batch_size: int = BATCH_SIZE
    drop_last_in_epochs: bool = False
    test_batch_size: int = BATCH_SIZE
    drop_last: bool = False

    def __post_init__(self):
        batch_sizes = (self.train_batch_size, self.val_batch_size, self.test_batch_size)
        counts = (
            self.epochs,
            self.passes_per_epoch,
            self.shares,
            self.batches_per_sync,
            *batch_sizes,
        )
        if min(counts) < 1 or self.image_size < 8:
            raise ValueError(
                "Counts must be at least 1, and the image size at least 8."
            )
        if self.train is not None and not math.isclose(
            self.train + self.val + self.test, 1
        ):
            raise ValueError("The shares of train, val and test must add up to 1.")


def load_params(path: str | Path | None = None) -> Params:
    """Load a TOML, JSON or YAML (requires PyYAML) file, defaulting to params.toml. Sections are flattened."""
    path = resources.files(__package__) / "params.toml" if path is None else Path(path)
    values = {}
    for section in _parse(path.read_text(encoding="utf-8"), path.suffix).values():
        for name, value in section.items():
            if values.setdefault(name, value) != value:
                raise ValueError(f"{path} gives two different values for {name}.")
    known_keys = {field.name for field in fields(Params)}
    if unknown_keys := sorted(values.keys() - known_keys):
        log.warning("%s: ignoring %s", path, ", ".join(unknown_keys))
    return Params(
        **{
            name: tuple(v) if isinstance(v, list) else v
            for name, v in values.items()
            if name in known_keys
        }
    )


def _parse(text: str, suffix: str) -> dict:
    if suffix in (".yaml", ".yml"):
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                "YAML parameters need PyYAML; TOML and JSON need nothing."
            ) from error
        return yaml.safe_load(text)
    return json.loads(text) if suffix == ".json" else tomllib.loads(text)
