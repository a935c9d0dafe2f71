"""Job input and output configuration. See ``conf/marts.toml`` for all settings."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

DEFAULT_CONFIG_PATH = "conf/marts.toml"
KEY_BUCKETS = 16


@dataclass(frozen=True)
class CsvSource:
    """A CSV file or directory, with options for Spark's CSV reader."""

    path: str
    options: Mapping[str, str | bool | int] = field(default_factory=dict)


@dataclass(frozen=True)
class Zones:
    """Directories for outputs, rejected rows and job state persisted between runs.

    Each dataset uses a subdirectory named after it, unless overridden in ``output_paths`` or
    ``error_paths``. Upserted tables are created with ``key_buckets`` buckets, and each batch reads
    and rewrites only the affected buckets.
    """

    output: str
    errors: str
    state: str
    output_paths: Mapping[str, str] = field(default_factory=dict)
    error_paths: Mapping[str, str] = field(default_factory=dict)
    key_buckets: int = KEY_BUCKETS

    @classmethod
    def under(cls, root: str) -> "Zones":
        """Return output, error and state zones under a single root directory."""
        return cls(f"{root}/output", f"{root}/errors", f"{root}/state")

    def output_of(self, name: str) -> str:
        return self.output_paths.get(name, f"{self.output}/{name}")

    def errors_of(self, name: str) -> str:
        return self.error_paths.get(name, f"{self.errors}/{name}")

    def state_of(self, name: str) -> str:
        return f"{self.state}/{name}"


@dataclass(frozen=True)
class Settings:
    """Settings parsed from a configuration file."""

    zones: Zones
    products: Sequence[CsvSource]
    customers: Sequence[CsvSource]
    orders: CsvSource
    raw_tables: str | None = None
    single_file_dimensions: bool = False
    extra_dimension_columns: bool = False
    upserted_dimensions: bool = False
    spark: Mapping[str, str | bool | int] = field(default_factory=dict)


def load_settings(path: str | Path = DEFAULT_CONFIG_PATH) -> Settings:
    """Read a TOML configuration file. Missing and unknown keys raise ``ValueError``."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    try:
        sections = {
            "zones": Zones(**config["zones"]),
            "products": _parse_csv_sources(config["products"]),
            "customers": _parse_csv_sources(config["customers"]),
            "orders": CsvSource(**config["orders"]),
        }
        return Settings(**(config | sections))
    except KeyError as error:
        raise ValueError(f"{path} lacks the section {error}") from error
    except TypeError as error:
        raise ValueError(f"{path} has a missing or unknown key: {error}") from error


def _parse_csv_sources(section: dict | list[dict]) -> list[CsvSource]:
    entries = section if isinstance(section, list) else [section]
    return [CsvSource(**entry) for entry in entries]
