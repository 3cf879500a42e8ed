"""Small column-level rules of the restore and retention jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paths that name the null device: a backup written there cannot be restored.
NULL_DEVICE_NAMES = ("NUL", "NUL:")
# Device codes of disk and tape media in the backup history.
DISK_DEVICES = (2, 102)
TAPE_DEVICES = (5, 105)
# Counter timestamps are whole seconds since this instant.
EPOCH_2000 = dt.datetime(2000, 1, 1)
# A database name that needs no quoting in a restore statement.
PLAIN_NAME = r"^[A-Za-z_][A-Za-z0-9_]*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_device(path: str | Column) -> Column:
    """True for 'Nul' or 'Nul:' in any case, ignoring trailing blanks; NULL stays NULL."""
    return F.upper(F.rtrim(_col(path))).isin(*NULL_DEVICE_NAMES)


def restore_type(backup_type: str | Column) -> Column:
    """'Database' for full and differential backups, 'Log' for log backups, else NULL."""
    t = _col(backup_type)
    return F.when(t.isin("D", "I"), F.lit("Database")).when(t == "L", F.lit("Log"))


def device_label(device_type: str | Column) -> Column:
    """'Disk' or 'Tape' from a device code; NULL for every other code."""
    d = _col(device_type)
    return F.when(d.isin(*DISK_DEVICES), F.lit("Disk")).when(d.isin(*TAPE_DEVICES), F.lit("Tape"))


def device_class(device_type: str | Column) -> Column:
    """As :func:`device_label` but 'Other' instead of NULL."""
    return F.coalesce(device_label(device_type), F.lit("Other"))


def quote_name(name: str | Column) -> Column:
    """A database name as written in a restore statement.

    Plain identifiers are written as they are; anything else is bracketed with
    each ``]`` doubled, so names with blanks, quotes or brackets stay one token.
    """
    n = _col(name)
    return F.when(n.rlike(PLAIN_NAME), n).otherwise(F.concat(F.lit("["), F.replace(n, F.lit("]"), F.lit("]]")), F.lit("]")))


def quote_string(text: str | Column) -> Column:
    """Body of a single-quoted string literal: each ``'`` doubled."""
    return F.replace(_col(text), F.lit("'"), F.lit("''"))


def trimmed_name(name: str | Column) -> Column:
    """A name with trailing blanks removed, for matching typed-in names to the catalog."""
    return F.rtrim(_col(name))


def replace_ignore_case(text: str | Column, find: str | Column, replacement: str | Column) -> Column:
    """Replace every occurrence of ``find`` (literal, any case) by ``replacement`` as written.

    Matching uses the case-insensitive collation, so no character of ``find``
    is ever read as a pattern; the untouched parts of ``text`` keep their case.
    """
    matched = F.replace(F.collate(_col(text), "UTF8_LCASE"), F.collate(F.lit(find), "UTF8_LCASE"), F.collate(F.lit(replacement), "UTF8_LCASE"))
    return F.collate(matched, "UTF8_BINARY")


def local_time(ts: dt.datetime) -> Column:
    """A wall-clock time as a literal that no session time zone moves."""
    return F.lit(ts.isoformat(" ")).cast("timestamp_ntz")


def encode_seconds_since_2000(ts: str | Column) -> Column:
    """Whole seconds from 2000-01-01 00:00:00 to ``ts``, fraction dropped, as int."""
    return F.timestamp_diff("SECOND", local_time(EPOCH_2000), _col(ts)).cast("int")


def decode_seconds_since_2000(seconds: str | Column) -> Column:
    """The local timestamp ``seconds`` after 2000-01-01 00:00:00."""
    return F.timestamp_add("SECOND", _col(seconds), local_time(EPOCH_2000))
