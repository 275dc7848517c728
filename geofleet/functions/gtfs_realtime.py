"""GTFS Realtime message classes, built at run time from the public specification.

No generated bindings are needed: the descriptor below is assembled with the
protobuf runtime, so executors only need ``google.protobuf`` installed. Only the
messages a vehicle-position feed uses are declared in full; trip updates and
alerts are declared empty, so their presence is still visible.

A caller holding the official compiled descriptor set can pass its bytes to
``feed_message_class`` instead.
"""

from __future__ import annotations

from functools import lru_cache

# Field numbers and enum values of the GTFS Realtime specification (proto2),
# as (name, number, type, label, message or enum type).
_OPT, _REP = "optional", "repeated"

ENUMS = {
    "Incrementality": [("FULL_DATASET", 0), ("DIFFERENTIAL", 1)],
    "VehicleStopStatus": [("INCOMING_AT", 0), ("STOPPED_AT", 1), ("IN_TRANSIT_TO", 2)],
    "CongestionLevel": [
        ("UNKNOWN_CONGESTION_LEVEL", 0),
        ("RUNNING_SMOOTHLY", 1),
        ("STOP_AND_GO", 2),
        ("CONGESTION", 3),
        ("SEVERE_CONGESTION", 4),
    ],
    "OccupancyStatus": [
        ("EMPTY", 0),
        ("MANY_SEATS_AVAILABLE", 1),
        ("FEW_SEATS_AVAILABLE", 2),
        ("STANDING_ROOM_ONLY", 3),
        ("CRUSHED_STANDING_ROOM_ONLY", 4),
        ("FULL", 5),
        ("NOT_ACCEPTING_PASSENGERS", 6),
        ("NO_DATA_AVAILABLE", 7),
        ("NOT_BOARDABLE", 8),
    ],
    "ScheduleRelationship": [
        ("SCHEDULED", 0),
        ("ADDED", 1),
        ("UNSCHEDULED", 2),
        ("CANCELED", 3),
        ("REPLACEMENT", 5),
        ("DUPLICATED", 6),
        ("DELETED", 7),
    ],
    "WheelchairAccessible": [
        ("NO_VALUE", 0),
        ("UNKNOWN", 1),
        ("WHEELCHAIR_ACCESSIBLE", 2),
        ("WHEELCHAIR_INACCESSIBLE", 3),
    ],
}

MESSAGES = {
    "FeedMessage": [
        ("header", 1, "message", _OPT, "FeedHeader"),
        ("entity", 2, "message", _REP, "FeedEntity"),
    ],
    "FeedHeader": [
        ("gtfs_realtime_version", 1, "string", _OPT, None),
        ("incrementality", 2, "enum", _OPT, "Incrementality"),
        ("timestamp", 3, "uint64", _OPT, None),
        ("feed_version", 4, "string", _OPT, None),
    ],
    "FeedEntity": [
        ("id", 1, "string", _OPT, None),
        ("is_deleted", 2, "bool", _OPT, None),
        ("trip_update", 3, "message", _OPT, "TripUpdate"),
        ("vehicle", 4, "message", _OPT, "VehiclePosition"),
        ("alert", 5, "message", _OPT, "Alert"),
    ],
    "TripUpdate": [],
    "Alert": [],
    "VehiclePosition": [
        ("trip", 1, "message", _OPT, "TripDescriptor"),
        ("position", 2, "message", _OPT, "Position"),
        ("current_stop_sequence", 3, "uint32", _OPT, None),
        ("current_status", 4, "enum", _OPT, "VehicleStopStatus"),
        ("timestamp", 5, "uint64", _OPT, None),
        ("congestion_level", 6, "enum", _OPT, "CongestionLevel"),
        ("stop_id", 7, "string", _OPT, None),
        ("vehicle", 8, "message", _OPT, "VehicleDescriptor"),
        ("occupancy_status", 9, "enum", _OPT, "OccupancyStatus"),
        ("occupancy_percentage", 10, "uint32", _OPT, None),
    ],
    "Position": [
        ("latitude", 1, "float", _OPT, None),
        ("longitude", 2, "float", _OPT, None),
        ("bearing", 3, "float", _OPT, None),
        ("odometer", 4, "double", _OPT, None),
        ("speed", 5, "float", _OPT, None),
    ],
    "TripDescriptor": [
        ("trip_id", 1, "string", _OPT, None),
        ("start_time", 2, "string", _OPT, None),
        ("start_date", 3, "string", _OPT, None),
        ("schedule_relationship", 4, "enum", _OPT, "ScheduleRelationship"),
        ("route_id", 5, "string", _OPT, None),
        ("direction_id", 6, "uint32", _OPT, None),
    ],
    "VehicleDescriptor": [
        ("id", 1, "string", _OPT, None),
        ("label", 2, "string", _OPT, None),
        ("license_plate", 3, "string", _OPT, None),
        ("wheelchair_accessible", 4, "enum", _OPT, "WheelchairAccessible"),
    ],
}

_PACKAGE = "geofleet.gtfs_realtime"


def _file_descriptor():
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FieldDescriptorProto
    types = {
        "string": fdp.TYPE_STRING,
        "bool": fdp.TYPE_BOOL,
        "uint32": fdp.TYPE_UINT32,
        "uint64": fdp.TYPE_UINT64,
        "float": fdp.TYPE_FLOAT,
        "double": fdp.TYPE_DOUBLE,
        "message": fdp.TYPE_MESSAGE,
        "enum": fdp.TYPE_ENUM,
    }
    labels = {_OPT: fdp.LABEL_OPTIONAL, _REP: fdp.LABEL_REPEATED}
    f = descriptor_pb2.FileDescriptorProto(
        name="geofleet_gtfs_realtime.proto", package=_PACKAGE, syntax="proto2"
    )
    for name, values in ENUMS.items():
        e = f.enum_type.add(name=name)
        for value_name, number in values:
            e.value.add(name=value_name, number=number)
    for name, fields in MESSAGES.items():
        m = f.message_type.add(name=name)
        for field_name, number, kind, label, type_name in fields:
            field = m.field.add(name=field_name, number=number, type=types[kind], label=labels[label])
            if type_name:
                field.type_name = f".{_PACKAGE}.{type_name}"
    return f


@lru_cache(maxsize=4)
def feed_message_class(descriptor_set: bytes | None = None):
    """The FeedMessage class, from a serialized descriptor set or the built-in schema."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    pool = descriptor_pool.DescriptorPool()
    if descriptor_set:
        fds = descriptor_pb2.FileDescriptorSet.FromString(descriptor_set)
        full_name = None
        for fd in fds.file:
            pool.Add(fd)
            for m in fd.message_type:
                if m.name == "FeedMessage":
                    full_name = f"{fd.package}.FeedMessage" if fd.package else "FeedMessage"
        if full_name is None:
            raise ValueError("descriptor set has no FeedMessage")
    else:
        pool.Add(_file_descriptor())
        full_name = f"{_PACKAGE}.FeedMessage"
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(full_name))
