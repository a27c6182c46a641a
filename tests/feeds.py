"""Building small feed tables inside tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from funnelcast.sources.schemas import SCHEMAS
from funnelcast.sources.tables import tables_from_frames

DANCE_UUID = "c3e9a4d2-16b7-4e08-b3f1-9a72c5d8e003"
PHOTO_UUID = "f0b6d8e1-2c39-47a5-8e1d-4b93a6c7f004"
DANCE = "Танцевальные залы"
PHOTO = "Фотостудии"
CONVERSION = "Бронирование успешно выполнено"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def epoch(s: str) -> int:
    return int(ts(s).replace(tzinfo=dt.timezone.utc).timestamp())


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def spheres_rows():
    return [
        {"sphere_uuid": DANCE_UUID, "sphere_name": DANCE, "commission_rate": Decimal("0.125")},
        {"sphere_uuid": PHOTO_UUID, "sphere_name": PHOTO, "commission_rate": Decimal("0.099")},
    ]


def event(device, when, payload, name=CONVERSION, with_ts=True):
    return {
        "device_id": device,
        "event_name": name,
        "event_json": payload,
        "event_datetime": ts(when),
        "event_timestamp": epoch(when) if with_ts else None,
        "event_receive_datetime": ts(when),
        "event_receive_timestamp": epoch(when),
        "os_name": "android",
        "app_version_name": "1.0",
    }


def install(device, when, tracker, with_ts=True):
    return {
        "device_id": device,
        "install_timestamp": epoch(when) if with_ts else None,
        "install_datetime": ts(when),
        "tracker_name": tracker,
        "is_reinstallation": False,
        "os_name": "android",
    }


def tables(spark, **rows):
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return tables_from_frames(spark, **frames)
