"""Dataset definitions for the daily files: file naming, landing directory and column mappings."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinbook.functions.times import parse_day_key


@dataclass(frozen=True)
class Field:
    """A mapping from a dotted, case-sensitive JSON ``path`` to a column.

    ``data_type`` is ``string``, ``timestamp_ntz`` or a numeric type. A record with no value for a ``required`` field is
    invalid. ``if_absent`` is the default string for a missing key; it does not apply to an explicit null.
    """

    column: str
    path: str
    data_type: str
    required: bool = False
    if_absent: str | None = None

    @property
    def keys(self) -> list[str]:
        return self.path.split(".")


@dataclass(frozen=True)
class Dataset:
    """A table loaded from one JSON Lines file per day, ``<folder>/<file_prefix>_yyyyMMdd.<file_extension>``.

    ``batch_size`` is the number of rows per insert when writing to a relational database.
    """

    name: str
    file_prefix: str
    fields: tuple[Field, ...]
    folder: str = ""
    file_extension: str = "jsn"
    batch_size: int = 10_000

    def __post_init__(self) -> None:
        if self.file_prefix.startswith(("_", ".")):
            raise ValueError(
                f"Spark would take files that begin with {self.file_prefix} for empty ones."
            )

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def file_name(self, day: str) -> str:
        return f"{self.file_prefix}_{day}.{self.file_extension}"

    def day_of(self, file_name: Column) -> Column:
        """Extract ``yyyyMMdd`` from a file name, or null unless it matches this dataset's pattern with a valid date."""
        pattern = rf"^{re.escape(self.file_prefix)}_([0-9]{{8}})\.{re.escape(self.file_extension)}\z"
        day = F.regexp_extract(file_name, pattern, 1)
        return F.when(parse_day_key(day).isNotNull(), day)


SPINS = Dataset(
    name="spin_events",
    file_prefix="Events",
    batch_size=20_000,
    fields=(
        Field("id", "id", "bigint"),
        Field("event_time", "EvtDatetime", "timestamp_ntz", required=True),
        Field("play_bet", "play.bet", "bigint"),
        Field("play_win", "play.win", "decimal(20,5)"),
        Field("altid_supid", "altId.supId", "string"),
        Field("altid_socid", "altId.socId", "string"),
        Field("device_id", "device.id", "string"),
        Field("device_id_type_os", "device.type.OS", "string"),
        Field("device_id_type_model", "device.type.Model", "string", if_absent=""),
        Field("device_platform", "device.platform", "string", if_absent=""),
    ),
)

LOGINS = Dataset(
    name="player_logins",
    file_prefix="Players",
    fields=(
        Field("id", "id", "bigint"),
        Field("login_date", "LoginDate", "timestamp_ntz"),
        Field("install_date", "InstallDate", "timestamp_ntz"),
        Field("revenue", "Revenue", "decimal(20,6)"),
    ),
)
