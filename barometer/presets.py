"""Default parameters of the weather deployment.

Every operator takes these as arguments; the values here are only defaults.
"""

from __future__ import annotations

# Topic that carries readings; other topics on the same stream are ignored.
TOPIC = "weather_obs"

# Board watchlist: canonical city name and its display position.
WATCHLIST: tuple[tuple[str, int], ...] = (
    ("Rabat", 1),
    ("Casablanca", 2),
    ("Marrakesh", 3),
)

# Canonical-name rules, applied in order to the stripped, lower-cased raw name.
# Each rule is (how, text, canonical): "equals" or "contains".
CANONICAL_RULES: tuple[tuple[str, str, str], ...] = (
    ("equals", "rabat", "Rabat"),
    ("contains", "casablanca", "Casablanca"),
    ("contains", "marrake", "Marrakesh"),
)

# Canonical name for a blank or missing raw name.
UNKNOWN_NAME = "Unknown"

# Display zone of the dashboards and the zone readings are stamped in.
DISPLAY_ZONE = "Africa/Casablanca"

# Wall-clock text format of CreationTime and of every local stamp.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Reading published when an API call fails or its body is incomplete.
DEFAULT_READING = {"CityName": "Rabat", "Temperature": 25.0, "Humidity": 50}

# Row caps that are features of the dashboards, not of the data.
RECENT_ROWS = 200       # live recent-rows buffer
TABLE_TOP_K = 500       # stored board's table branch reads this many newest rows
MAX_ARCHIVE_FILES = 300  # stored board's file branch reads this many part files
PREVIEW_ROWS = 20

# Dashboard source setting values (lower-cased, untrimmed) that select the stream.
LIVE_FLAG_VALUES = ("1", "true", "yes")

# Plausible measure ranges; values outside are physically impossible.
TEMPERATURE_RANGE = (-90.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)

# Archive columns, in file order.
ARCHIVE_COLUMNS = ("CityName", "Temperature", "Humidity", "CreationTime", "CreationDate")
