"""Default business settings for jobs, which callers can override."""

# Series code for ordinary shares.
EQUITY_SERIES = "EQ"

# Number of largest equities tracked by the dashboards.
UNIVERSE_SIZE = 1000

# Window lengths, in trading sessions, of the stored and the market-breadth moving averages.
MOVING_AVERAGE_PERIODS = (20, 50, 100, 200)
BREADTH_PERIODS = (20, 50, 200)

# Calendar days to look back for the latest trading session, including the start date.
LOOKBACK_DAYS = 10

# Inclusive market-cap rank cutoffs for large-cap and mid-cap stocks.
LARGE_CAP_MAX_RANK = 100
MID_CAP_MAX_RANK = 250

# Index codes that get a column in the wide tables. An explicit list keeps report schemas
# stable when an index has no data for a day or is not tracked yet.
INDEX_CODES = (
    "all_500",
    "banks",
    "drugs",
    "metals",
    "mid_small_400",
    "motors",
    "power",
    "property",
    "screens",
    "staples",
    "state_banks",
    "state_firms",
    "swing_gauge",
    "tech",
    "top_50",
    "works",
)
