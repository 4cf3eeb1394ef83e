"""Record layouts shared by every job."""

from pyspark.sql import types as T

# The six sensor axes in the order readings, dashboard records and
# diagnostics list them: three angular rates, then three linear accelerations.
AXES = ("gyroX", "gyroY", "gyroZ", "accX", "accY", "accZ")

# Field names of a threshold record as the maintenance system spells them,
# mapped to the reading axis each one bounds.  Records list acc before gyro,
# so fields are always read by name, never by position.
THRESHOLD_AXIS_FIELDS = {
    "gyroX": "GYROX",
    "gyroY": "GYROY",
    "gyroZ": "GYROZ",
    "accX": "ACCX",
    "accY": "ACCY",
    "accZ": "ACCZ",
}

# Positional roles of the records in a threshold reply: record 0 is the
# baseline, records 1 and 2 are the level-1 and level-2 limits.
PROFILE_ROLES = ("baseline", "limit1", "limit2")

# Fixed schema of a message-source record (the Kafka source schema).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A reading on the wire: nine JSON strings.
WIRE_FIELDS = ("deviceId", "msgID", "utctime") + AXES

WIRE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in WIRE_FIELDS])

THRESHOLD_FIELDS = ("DEVICEID", "ACCX", "ACCY", "ACCZ", "GYROX", "GYROY", "GYROZ")

THRESHOLD_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in THRESHOLD_FIELDS]
)

def profile_columns():
    """Flat column names of a profile: baseline_<axis>, limit1_<axis>, limit2_<axis>."""
    return [f"{role}_{axis}" for role in PROFILE_ROLES for axis in AXES]


PROFILE_SCHEMA = T.StructType(
    [T.StructField("deviceId", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in profile_columns()]
)
