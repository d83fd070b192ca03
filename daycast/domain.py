"""Column names and constants shared by every job."""

SITE = "site_id"
PROBE = "probe_id"
DATE = "obs_date"
TARGET_DATE = "target_date"
HORIZON = "horizon_days"
SITE_DAY = (SITE, DATE)
PROBE_DAY = (PROBE, DATE)
READING_KEY = (PROBE, "time_tag")
FORECAST_KEY = (SITE, TARGET_DATE, HORIZON)

# Sort key that orders fetches from oldest to newest.
FETCH_ORDER = ("fetched_at", "fetch_id")

# Each geomagnetic index has eight three-hour slots per day; "ap" is the daily value.
KP_SLOTS = tuple(f"kp{slot}" for slot in range(1, 9))
AP_SLOTS = tuple(f"ap{slot}" for slot in range(1, 9))
INDEX_SLOTS = KP_SLOTS + AP_SLOTS
INDEX_VALUES = (*INDEX_SLOTS, "ap")

WEATHER_VALUES = ("cloud_cover_mean", "precipitation_sum", "sunshine_duration")
SOLAR_VALUES = ("vsw", "bz", "density", "pressure")
PLASMA_VALUES = ("density", "speed", "temperature")

# A storm day has ap at or above this threshold. Storms are forecast one to five days ahead.
AP_THRESHOLD = 15
HORIZONS = (1, 2, 3, 4, 5)

# Minimum probability for predicting a storm, unless the model was saved with its own threshold.
DECISION_THRESHOLD = 0.5
