"""Declared category domains, table schemas and model constants.

Category labels and their order are part of the model's file format: the robot
loads CPT files whose headers use exactly these strings, so they are kept here
in one place and in their natural (declared) order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Door onset label domain, in the order the wide CPT files list it.
DOOR_VALUES = [False, True]

# Bump increment categories of the bump CPT, in declared order.
BUMP_LABELS = ["0", "1", "2", "More than 2"]

# IR level categories of the wall CPT, in declared order.
IR_LABELS = ["Low", "Medium", "High"]

# Wall distance categories, in declared order.
WALL_LABELS = [
    "Very Close (0-500)",
    "Close (500-1500)",
    "Moderate (1500-3000)",
    "Far (>3000)",
]

# Column names of the learner's telemetry log header, in file order.
LEARNER_NAMES = [
    "Time",
    "Number_of_Bumps",
    "Number_of_Doors_Detected",
    "Distance_to_Wall",
    "Right_IR_Reading",
    "Odometer_X_mm",
    "Odometer_Y_mm",
    "Odometer_Heading_degrees",
]

# Display header the collection robot prints, in file order.
DISPLAY_NAMES = [
    "Time",
    "Number of Bumps",
    "Number of Doors Detected",
    "Distance to Wall",
    "Right IR Reading",
    "Odometer X (mm)",
    "Odometer Y (mm)",
    "Odometer Heading (degrees)",
]

# Our telemetry column names, position for position with the two headers above.
TELEMETRY_NAMES = [
    "time_s",
    "bumps",
    "doors",
    "distance",
    "ir",
    "x_mm",
    "y_mm",
    "heading_deg",
]

# Headers of the three CPT files the robot loads.
BUMP_CPT_HEADER = ["Door Detected"] + BUMP_LABELS
WALL_CPT_HEADER = ["IR Value Category", "Door Detected"] + WALL_LABELS
DOOR_CPT_HEADER = ["Bumps Category", "Wall Distance Category", "Probability of Door Detection"]

# File names of the exported CPTs.
BUMP_CPT_FILE = "cpt_bumps_given_door_detected.csv"
WALL_CPT_FILE = "cpt_wall_distance_given_ir_and_door.csv"
DOOR_CPT_FILE = "cpt_door_detection.csv"

# Model names of the long CPT table.
MODEL_BUMPS = "bumps_given_door"
MODEL_WALL = "wall_given_ir_door"
MODEL_DOOR = "door_given_bumps_wall"
MODEL_PRIOR = "door_prior"

# Probability given to a door-table cell that has no rows.
DOOR_CELL_DEFAULT = 0.10

SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("sensors", T.ArrayType(T.DoubleType())),
        T.StructField("sensors2", T.ArrayType(T.DoubleType())),
        T.StructField("bump_side", T.StringType()),
        T.StructField("x_mm", T.DoubleType()),
        T.StructField("y_mm", T.DoubleType()),
        T.StructField("heading_deg", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("time_s", T.DoubleType()),
        T.StructField("bumps", T.LongType()),
        T.StructField("doors", T.LongType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("ir", T.DoubleType()),
        T.StructField("x_mm", T.DoubleType()),
        T.StructField("y_mm", T.DoubleType()),
        T.StructField("heading_deg", T.DoubleType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

CPT_LONG_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("parent1", T.StringType()),
        T.StructField("parent2", T.StringType()),
        T.StructField("child", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("p", T.DoubleType()),
    ]
)
