"""Explicit schemas for every record the engine reads or writes.

Nothing is inferred: topic records, position messages, result elements and
fence catalogs all have a fixed shape, so the same plan works on a batch table
and on a stream.
"""

from pyspark.sql import types as T

# Columns of a topic record, as the Kafka source yields them and as archives store them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

POSITION = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("bearing", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
    ]
)

CORRUPT_FIELD = "_corrupt_record"

# The fields of a position message that downstream jobs read. Other fields of the
# feed's vehicle message (trip, stop, status, ...) are ignored on read.
POSITION_MESSAGE = T.StructType(
    [
        T.StructField("entity_id", T.StringType()),
        T.StructField("processing_timestamp", T.LongType()),
        T.StructField("position", POSITION),
        T.StructField("vehicle", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("timestamp", T.StringType()),
    ]
)

POSITION_MESSAGE_WITH_CORRUPT = T.StructType(
    POSITION_MESSAGE.fields + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

# One element of a result message: the outcome of one position against one fence.
RESULT_ELEMENT = T.StructType(
    [
        T.StructField("geofence_id", T.StringType()),
        T.StructField("geofence_name", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("is_inside", T.BooleanType()),
    ]
)

# Result elements as read back from the results topic; an optional event time
# may travel with them.
RESULT_ELEMENT_READ = T.StructType(
    RESULT_ELEMENT.fields + [T.StructField("timestamp", T.StringType())]
)

RING = T.ArrayType(T.ArrayType(T.DoubleType()))

GEOFENCE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("coordinates", RING),
    ]
)
