"""Small catalogs built in the tests: backup histories with known restore plans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from chainward.schemas import BACKUP_SETS, MEDIA_FAMILIES

EXT = {"D": "bak", "I": "dif", "L": "trn"}


def backup_set(
    set_id: int,
    kind: str,
    first: int | None,
    last: int | None,
    epoch: int | None,
    database: str = "shop",
    server: str = "srv",
    day: int | None = None,
    finish: dt.datetime | None = None,
    start: dt.datetime | None = ...,
    copy_only: bool | None = False,
    stripes: int = 1,
    media_set: int | None = None,
    size: int = 1000,
) -> dict:
    """One backup set; set n starts and finishes at noon on 2024-01-n unless told otherwise."""
    day = set_id if day is None else day
    finish = finish or dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day - 1)

    def lsn(v):
        return None if v is None else Decimal(v)

    return {
        "backup_set_id": set_id,
        "media_set_id": media_set if media_set is not None else set_id,
        "server_name": server,
        "database_name": database,
        "type": kind,
        "is_copy_only": copy_only,
        "first_family_number": 1,
        "last_family_number": stripes,
        "first_lsn": lsn(first),
        "last_lsn": lsn(last),
        "database_backup_lsn": lsn(epoch),
        "checkpoint_lsn": lsn(first),
        "backup_start_date": finish if start is ... else start,
        "backup_finish_date": finish,
        "backup_size": size,
        "compressed_backup_size": size // 2,
        "recovery_model": "FULL",
        "user_name": "tester",
        "description": None,
        "collected_at": finish,
    }


def files_for(s: dict, path: str | None = None, device: int = 2, label: int | None = None) -> list[dict]:
    """The stripe files of a set, at /b/<label>.<ext> (one row per stripe)."""
    label = s["backup_set_id"] if label is None else label
    out = []
    for stripe in range(1, s["last_family_number"] + 1):
        name = path or (f"/b/{label}.{EXT.get(s['type'], 'bak')}" if s["last_family_number"] == 1 else f"/b/{label}_{stripe}.{EXT.get(s['type'], 'bak')}")
        out.append(
            {
                "media_set_id": s["media_set_id"],
                "family_sequence_number": stripe,
                "mirror": 0,
                "physical_device_name": name,
                "device_type": device,
                "media_family_id": f"guid-{s['media_set_id']}-{stripe}",
            }
        )
    return out


def frames(spark, sets: list[dict], files: list[dict]):
    order_s = [f.name for f in BACKUP_SETS.fields]
    order_m = [f.name for f in MEDIA_FAMILIES.fields]
    s = spark.createDataFrame([tuple(r[c] for c in order_s) for r in sets], BACKUP_SETS)
    m = spark.createDataFrame([tuple(r[c] for c in order_m) for r in files], MEDIA_FAMILIES)
    return s, m


# The base history of the golden cases: (set, type, first_lsn, last_lsn, epoch).
BASE_HISTORY = [
    (1, "D", 100, 110, None),
    (2, "L", 90, 150, 100),
    (3, "I", 160, 170, 100),
    (4, "L", 150, 200, 100),
    (5, "L", 200, 250, 100),
    (6, "L", 250, 300, 100),
    (7, "L", 300, 350, 100),
]
