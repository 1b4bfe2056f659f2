"""Business rules shared across jobs. Durations are in milliseconds."""

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Events that reach the collector with a longer delay than this bypass the streaming jobs.
ALLOWED_LATENESS_MS = 5 * MINUTE_MS

# An inactivity gap of at least this length ends a user's session.
SESSION_GAP_MS = 30 * MINUTE_MS

# A session profile is served for this long after its last activity.
PROFILE_TTL_MS = 2 * HOUR_MS

# Latency SLOs: end to end from browser event to queryable count, and for a single feature lookup.
FRESHNESS_TARGET_MS = 2_500
LOOKUP_TARGET_MS = 10

# Quantiles shown in latency reports, keyed by column name.
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# A user with more events than this in one minute is classified as a bot.
MAX_HUMAN_EVENTS_PER_MINUTE = 20

# Placeholder user IDs shared by many visitors.
SHARED_USER_IDS = ("usr_guest", "")

# Event types in the purchase funnel.
PAGE_VIEW = "page_view"
SEARCH = "search"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"

# Default train/test split: models train on events that arrived before 2025-03-06 UTC and are evaluated on the rest.
DEFAULT_CUTOFF_MS = 1_741_219_200_000
