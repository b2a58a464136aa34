"""Input schema: the declared name, type and format of each raw field."""

from dataclasses import dataclass
from pathlib import Path

from cardsift.config.loading import ConfigError, read_config, shipped

FIELD_TYPES = ("string", "int", "double", "date", "timestamp")


@dataclass(frozen=True)
class Field:
    """A field definition. A `string` with a `format` is not cast, but should match the format."""

    name: str
    type: str = "string"
    nullable: bool = True
    format: str | None = None

    def __post_init__(self) -> None:
        if self.type not in FIELD_TYPES:
            raise ConfigError(
                f"field {self.name} has type {self.type!r}; use one of {FIELD_TYPES}"
            )


@dataclass(frozen=True)
class Schema:
    """Field definitions in declaration order."""

    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        duplicate_names = sorted(
            {name for name in self.names if self.names.count(name) > 1}
        )
        if duplicate_names:
            raise ConfigError(f"fields declared twice: {duplicate_names}")

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if not field.nullable]

    def field(self, name: str) -> Field:
        """Return the definition of `name`. Undeclared columns default to nullable strings."""
        return next((field for field in self.fields if field.name == name), Field(name))


def load_schema(path: str | Path | None = None) -> Schema:
    """Load a schema file, defaulting to the bundled card export schema."""
    path = path or shipped("schema")
    try:
        return Schema(tuple(Field(**entry) for entry in read_config(path)["fields"]))
    except (KeyError, TypeError) as error:
        raise ConfigError(
            f"{path}: expected a list of fields, but found {error}"
        ) from error
