"""The configured report run: report time, event span, experiments and seed.

These are the defaults of the scheduled jobs.  Every job takes them as
keyword arguments, so a scheduler passes its own run time instead.
"""

# Report time of the daily runs (reports cover complete days before it).
REPORT_AS_OF = "2026-03-08 11:00:00"

# Start of the week for which returning users are forecast.
FORECAST_AS_OF = "2026-03-02 00:00:00"

# Calendar days covered by the event logs, both ends included.
EVENT_SPAN = ("2026-02-02", "2026-03-08")

# First slot start of the alert backfill and of the live slot stream.
SERIES_START = "2026-02-02 00:00:00"

# End of the last slot that the configured stream run reports.
STREAM_UNTIL = "2026-03-08 23:00:00"

# Registry IDs of the experiments analysed by default: the A/B test, the two arm
# pairs compared for sensitivity, and the two A/A checks of the traffic split.
AB_EXPERIMENT = 4102
LINEARIZATION_EXPERIMENTS = (4103, 4102)
AA_EXPERIMENT = 4101
SECOND_AA_EXPERIMENT = 4105

# Seed of every hashed random draw (bootstrap weights, resampling, forest cuts).
SEED = 42

# Daily report windows: the feed report shows 7 days, the product report 8.
FEED_REPORT_DAYS = 7
PRODUCT_REPORT_DAYS = 8

# Backfill and store-maintenance ranges of report days.
BACKFILL_DAYS = ("2026-02-09", "2026-03-09")
STORE_RUN_DAYS = ("2026-02-03", "2026-03-09")
