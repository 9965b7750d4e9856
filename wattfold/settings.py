"""Domain constants, used as defaults for job parameters."""

# Durations, in seconds.
MINUTE = 60
HOUR = 3600
DAY = 86400
BUCKET_SECONDS = 5 * MINUTE

# Grid feeds: the fallback region, the time zone of the operating day, the ratio of estimated
# capacity to peak load, and the lookback window retained from each pull.
DEFAULT_REGION = "MAIN"
LOCAL_ZONE = "America/Chicago"
CAPACITY_HEADROOM = 1.15
LOOKBACK_HOURS = 24

# Strain (load / capacity): severity levels, their thresholds, and the valid range.
NORMAL, ELEVATED, CRITICAL = STRAIN_LEVELS = ("NORMAL", "ELEVATED", "CRITICAL")
ELEVATED_RATIO = 0.75
CRITICAL_RATIO = 0.90
VALID_RATIO_RANGE = (0.0, 1.5)
MAX_GRID_GAP_SECONDS = 20 * MINUTE

# Meters: lifecycle event types, the reporting interval, and the nominal probability per interval
# of going offline, recovering and faulting.
ONLINE, OFFLINE, FAULT = EVENT_TYPES = ("online", "offline", "fault")
REPORTING_INTERVAL_SECONDS = 5
NOMINAL_OFFLINE_RATE = 0.0005
NOMINAL_RECOVERY_RATE = 0.05
NOMINAL_FAULT_RATE = 0.0002

# Gaps between a meter's readings: the maximum attributable to dropped readings, and the maximum
# before its collector is considered down.
MAX_READING_GAP_SECONDS = 15
MAX_SESSION_GAP_SECONDS = 10 * MINUTE

# Household load: the fallback temperature, the cooling threshold, and the mean and maximum normal
# power draw, each modelled as a base load plus a load per cooling degree.
DEFAULT_TEMP_C = 30.0
COOLING_THRESHOLD_C = 24.0
MEAN_BASE_KW = 0.82
MEAN_COOLING_KW_PER_C = 0.325
MAX_BASE_KW = 1.15
MAX_COOLING_KW_PER_C = 0.40

# Normal supply voltage: 240 V plus or minus three standard deviations of 1.5 V.
NORMAL_VOLTAGE_RANGE = (235.5, 244.5)

# Nominal daily load and generation profiles of a region, by UTC hour.
NOMINAL_MEAN_LOAD_MW = 53_000
NOMINAL_LOAD_SWING_MW = 15_000
NOMINAL_PEAK_HOUR = 17
NOMINAL_SOLAR_PEAK_MW = 4_000
NOMINAL_DAYLIGHT_HOURS = (6, 20)
NOMINAL_WIND_MW = 6_000
