"""Names and constants of the wearable reading data model."""

from __future__ import annotations

# The eleven reading fields, in the order a feed message carries them.
READING_FIELDS = (
    "id", "temperature", "date", "hour", "calories", "distance",
    "bpm", "steps", "age", "gender", "bmi",
)

# Numeric measures that are mean-filled after capping.
MEASURES = ("temperature", "calories", "distance", "bpm", "steps")

# Measures capped by interquartile fences and by sigma fences.
IQR_COLUMNS = ("calories", "distance", "steps")
SIGMA_COLUMNS = ("bpm",)

# Categorical fields.
CATEGORY_COLUMNS = ("gender", "age", "bmi")

# Text fields of a typed reading.
TEXT_FIELDS = ("id", "age", "gender", "bmi")

# Fields a reading cannot do without.
KEY_FIELDS = ("id", "date", "hour")

# The missing-value marker that a bare JSON NaN becomes when read into a text
# field: five characters, the double quotes included.
SENTINEL = '"NaN"'

# Tokens a history CSV export writes for a missing value.
CSV_NA_TOKENS = ("", "NA", "NaN", "nan", "N/A", "null")

# Columns a history export may carry beyond the reading fields.
HISTORY_EXTRA_COLUMNS = ("resting_hr", "spo2", "mood", "device_note")

# Output schema of a typed reading (after the lenient casts).
TYPED_READING_DDL = (
    "id string, temperature double, date date, hour double, calories double, "
    "distance double, bpm double, steps double, age string, gender string, bmi string"
)
